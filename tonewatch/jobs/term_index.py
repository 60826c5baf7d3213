"""A persisted inverted index over result texts, so a search reads only its own tokens' postings."""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)

from tonewatch.functions.text import distinct_tokens, tokenize
from tonewatch.operators import fuzzy, search
from tonewatch.operators.relational import (
    MAX_BROADCAST_ROWS,
    collect_if_small,
    get_shuffle_partitions,
    to_sql_literals,
    with_computed,
)
from tonewatch.sources.batch_table import BatchTable, CommitFolder
from tonewatch.workspace import materialized

POSTING_SCHEMA = "token string, doc_no bigint, positions array<int>"
DOCUMENT_FIELDS_SCHEMA = (
    "doc_no bigint, id string, source string, timestamp timestamp, sentiment string, "
    "confidence double"
)
FILE_RANGE_SCHEMA = "file string, first_token string, last_token string"

MAX_SEARCHED_TOKENS = 100_000

# Target number of postings per sort or aggregation task (about 100 MB). Sets the partition count.
ENTRIES_PER_TASK = 1_000_000

# Broadcast up to this many hits to avoid shuffling the document fields table.
MAX_BROADCAST_HITS = 100_000


class TermIndex:
    """Inverted index with one posting per token and document, holding zero-based token positions.

    Each load's postings are range-partitioned and sorted by token and document, which also spreads
    frequent tokens across files. A small table records the token range of each file. A rare token
    is therefore in one file per load, regardless of how many tasks wrote it. Filterable document
    fields are stored alongside the postings, so searches never read the text.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.postings = BatchTable(spark, f"{path}/entries", POSTING_SCHEMA)
        self.fields = BatchTable(spark, f"{path}/fields", DOCUMENT_FIELDS_SCHEMA)
        self.ranges = BatchTable(spark, f"{path}/ranges", FILE_RANGE_SCHEMA)
        self._entries_written: dict[CommitFolder, int] = {}

    def add(self, documents: DataFrame, load: str) -> bool:
        """Index the documents unless ``load`` is already indexed. Return whether it was new."""
        if self.ranges.has_load(load):
            return False
        self.fields.append(documents, load)
        postings, observation = _counted(_build_postings(documents))
        # Materialize first, or sampling for range partitioning would tokenize every text again.
        with materialized(postings, "entries") as postings:
            posting_count = observation.get["entries"]
            if self.postings.append(_sort_postings(postings, posting_count), load):
                self._entries_written[self.postings.batch(load)] = posting_count
        # Searches locate postings only through the ranges table, so this makes the load searchable.
        return self.ranges.append(self._ranges_of(self.postings.batch(load)), load)

    def catch_up(self, results: BatchTable, key: str = "doc_no") -> None:
        """Index the table's current rows that are missing from the index, skipping deleted rows."""
        snapshot, later_batches = results.current()
        if snapshot:
            snapshot_df = results.scan([snapshot]).withColumnRenamed(key, "doc_no")
            load = f"snapshot-{snapshot.name}"
            if not self.ranges.has_load(load):
                # Write the fields first so that a retry knows which documents belong to this load.
                self.fields.append(
                    snapshot_df.join(self.fields.read(), "doc_no", "left_anti"), load
                )
                self.add(
                    snapshot_df.join(
                        self.fields.read_load(load), "doc_no", "left_semi"
                    ),
                    load,
                )
        for batch in later_batches:
            self.add(results.scan([batch]).withColumnRenamed(key, "doc_no"), batch.name)

    def remove(self, doc_nos: DataFrame) -> None:
        """Rewrite the index as a single load, excluding the given ``doc_no`` values."""
        can_broadcast = doc_nos.count() <= MAX_BROADCAST_ROWS
        doc_nos = F.broadcast(doc_nos) if can_broadcast else doc_nos
        remaining_postings, observation = _counted(
            self._entries_without(doc_nos, can_broadcast)
        )
        self.postings.replace(remaining_postings)
        snapshot, _ = self.postings.current()
        self._entries_written = {snapshot: observation.get["entries"]}
        self.ranges.replace(self._ranges_of(snapshot))
        self.fields.replace(self.fields.read().join(doc_nos, "doc_no", "left_anti"))

    def purge(self) -> list[str]:
        """Run ``BatchTable.purge`` on every table in the index."""
        return self.postings.purge() + self.ranges.purge() + self.fields.purge()

    def entries(self) -> DataFrame:
        return self.postings.read()

    def lookup(self, tokens: Sequence[str]) -> DataFrame:
        """Return the postings for ``tokens``, reading only files whose range covers one of them."""
        if not tokens:
            return self.postings.scan([])
        file_ranges = self.ranges.read().filter(
            f"exists(array({to_sql_literals(tokens)}), t -> t >= first_token AND t <= last_token)"
        )
        paths = [
            f"{self.postings.path}/{file}"
            for (file,) in file_ranges.select("file").collect()
        ]
        if not paths:
            return self.postings.scan([])
        postings = self.spark.read.schema(POSTING_SCHEMA).parquet(*paths)
        return postings.filter(f"token IN ({to_sql_literals(tokens)})")

    def search(
        self, query: str, mode: Literal["any", "all"] = "any", **filters
    ) -> DataFrame:
        """Return the fields of documents that contain any, or all, of the query's tokens.

        Each row includes the ``matched`` token count, total ``occurrences`` and a ``has_all`` flag.
        ``filters`` are passed to ``operators.search.filter_results``.
        """
        if mode not in ("any", "all"):
            raise ValueError(f"mode is 'any' or 'all', not {mode!r}")
        query_df = self.spark.range(1).withColumns(
            {"search_name": lit(""), "query": lit(query)}
        )
        hits, posting_count = self._hits(query_df)
        hits = hits.drop("search_name").filter("has_all" if mode == "all" else "true")
        return _join_hits(
            search.filter_results(self.fields.read(), **filters), hits, posting_count
        )

    def fuzzy_search(
        self,
        query: str,
        mode: Literal["any", "all"] = "any",
        max_edits: int | None = None,
        **filters,
    ) -> DataFrame:
        """Return the fields of documents that ``operators.fuzzy.match_fuzzy`` would match.

        Only the token column is scanned in full. Whole postings are read for similar tokens only.
        """
        dictionary = self.entries().select("token").distinct()
        query_df = search.create_single_search(self.spark, query, mode)
        expanded = fuzzy.expand_searches(query_df, dictionary, max_edits)
        documents = search.filter_results(self.fields.read(), **filters)
        postings = self._entries_of(expanded)
        hits = _join_hits(documents, postings, postings.count())
        return fuzzy.match_expanded_searches(hits, expanded, documents.columns).drop(
            "search_name"
        )

    def saved_search_hits(self, searches: DataFrame) -> DataFrame:
        """Return one row per saved search and matching document, in the format of ``search``."""
        hits, count = self._hits(searches)
        hits = hits.join(search.rename_search_filters(searches), "search_name")
        hits = _join_hits(
            self.fields.read(), hits.filter("has_all OR match_mode <> 'and'"), count
        )
        return hits.filter(search.SEARCH_FILTER_PREDICATE).select(
            "search_name",
            *self.fields.schema.names,
            "matched",
            "occurrences",
            "has_all",
        )

    def _folders(self) -> list[CommitFolder]:
        snapshot, later_batches = self.postings.current()
        return [snapshot, *later_batches] if snapshot else later_batches

    def _entry_count(self) -> int:
        """Count all postings, reusing cached counts for folders that this instance wrote."""
        folders = self._folders()
        cached_counts = self._entries_written
        uncounted_folders = [
            folder for folder in folders if folder not in cached_counts
        ]
        scanned_count = (
            self.postings.scan(uncounted_folders).count() if uncounted_folders else 0
        )
        return scanned_count + sum(cached_counts.get(folder, 0) for folder in folders)

    def _entries_without(self, doc_nos: DataFrame, broadcast: bool) -> DataFrame:
        """Return postings not in ``doc_nos`` as sorted ranges, reusing those of a single load."""
        folders = self._folders()
        if len(folders) != 1:
            count = self._entry_count()
            postings = (
                self.entries()
                if broadcast
                else _repartition_by_document(self.entries(), count)
            )
            return _sort_postings(postings.join(doc_nos, "doc_no", "left_anti"), count)
        postings = _read_one_file_per_task(self.spark, folders[0])
        if broadcast:
            return postings.join(doc_nos, "doc_no", "left_anti")
        postings_with_file_id = postings.withColumn("file", spark_partition_id())
        # The file id makes a posting up to 1/8 larger, so each task gets fewer rows.
        return (
            _repartition_by_document(
                postings_with_file_id, self._entry_count() * 9 // 8
            )
            # Spark would push an anti join below the repartition, adding a shuffle of larger tasks.
            .join(doc_nos.select("doc_no", lit(True).alias("erased")), "doc_no", "left")
            .filter(isnull("erased"))
            .repartitionById(len(postings.inputFiles()), "file")
            .select(*postings.columns)
            .sortWithinPartitions("token", "doc_no")
        )

    def _ranges_of(self, folder: CommitFolder) -> DataFrame:
        """Return the minimum and maximum token of each file in ``folder``.

        Spark uses a sort-based aggregate for string min/max, so tokens are deduplicated first.
        """
        relative_dir = lit(
            f"{folder.path.removeprefix(self.postings.path).lstrip('/')}/"
        )
        return (
            self.postings.scan([folder])
            .groupBy(concat(relative_dir, "_metadata.file_name").alias("file"), "token")
            .count()
            # Reference the count so that the optimizer does not drop this aggregation as redundant.
            .filter(col("count") > 0)
            .groupBy("file")
            .agg(
                F.min("token").alias("first_token"), F.max("token").alias("last_token")
            )
        )

    def _entries_of(self, query_tokens: DataFrame) -> DataFrame:
        tokens = collect_if_small(
            query_tokens.select("token").distinct(), MAX_SEARCHED_TOKENS
        )
        if tokens is None:
            raise ValueError(
                f"Searches may name at most {MAX_SEARCHED_TOKENS} tokens at a time"
            )
        return self.lookup([token for (token,) in tokens])

    def _hits(self, searches: DataFrame) -> tuple[DataFrame, int]:
        """Return one row per search and matching document, plus the number of matched postings."""
        query_tokens = with_computed(searches, tokens=distinct_tokens("query")).select(
            "search_name",
            size("tokens").alias("wanted"),
            explode("tokens").alias("token"),
        )
        matched_postings = self._entries_of(query_tokens).join(query_tokens, "token")
        posting_count = matched_postings.count()
        hits = (
            _repartition_by_document(matched_postings, posting_count)
            .groupBy("search_name", "doc_no", "wanted")
            .agg(
                F.count("*").cast("int").alias("matched"),
                F.sum(size("positions")).alias("occurrences"),
            )
            .withColumn("has_all", col("matched") == col("wanted"))
            .drop("wanted")
        )
        return hits, posting_count

    def tokens_per_document(self) -> DataFrame:
        """Count distinct ``tokens`` per document. Documents without tokens are omitted."""
        postings = self.entries().select("doc_no")
        by_document = _repartition_by_document(postings, self._entry_count()).groupBy(
            "doc_no"
        )
        return by_document.agg(F.count("*").cast("int").alias("tokens"))

    def dictionary(self) -> DataFrame:
        """Return one row per token with aggregate statistics over its postings."""
        position_sum = aggregate(
            "positions", lit(0).cast("bigint"), lambda acc, pos: acc + pos
        )
        return (
            self.entries()
            .groupBy("token")
            .agg(
                F.count("*").alias("docs"),
                F.sum(size("positions")).alias("occurrences"),
                F.sum(position_sum).alias("position_sum"),
                F.min("doc_no").alias("first_doc_no"),
                F.max("doc_no").alias("last_doc_no"),
            )
        )


def _partition_count_args(df: DataFrame, row_count: int) -> list[int]:
    """Return ``[num_partitions]`` for ``row_count`` postings, or ``[]`` if they fit in one task.

    Without an explicit count, Spark coalesces partitions by compressed size, far exceeding the
    target task size.
    """
    num_tasks = math.ceil(row_count / ENTRIES_PER_TASK)
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism, get_shuffle_partitions(df)
    )
    return [max(num_tasks, parallelism)] if num_tasks > 1 else []


def _repartition_by_document(df: DataFrame, row_count: int) -> DataFrame:
    """Hash-partition by ``doc_no``.

    A document's postings span many files, so partial aggregation before the shuffle saves little.
    """
    return df.repartition(*_partition_count_args(df, row_count), "doc_no")


def _join_hits(documents: DataFrame, hits: DataFrame, row_count: int) -> DataFrame:
    """Join about ``row_count`` hits to their documents, limiting each side's size per task."""
    if row_count <= MAX_BROADCAST_HITS:
        return documents.join(F.broadcast(hits), "doc_no")
    row_count += documents.count()
    # Force a sort-merge join: Spark sizes hits by the compressed postings and would broadcast them.
    return _repartition_by_document(documents, row_count).join(
        _repartition_by_document(hits, row_count).hint("merge"), "doc_no"
    )


def _sort_postings(entries: DataFrame, row_count: int) -> DataFrame:
    partitioned = entries.repartitionByRange(
        *_partition_count_args(entries, row_count), "token", "doc_no"
    )
    return partitioned.sortWithinPartitions("token", "doc_no")


def _counted(entries: DataFrame) -> tuple[DataFrame, Observation]:
    """Return the postings and an observation that holds their row count once they are written."""
    observation = Observation()
    return entries.observe(observation, F.count("*").alias("entries")), observation


def _read_one_file_per_task(spark: SparkSession, folder: CommitFolder) -> DataFrame:
    """Read a folder's postings with at most one file per task.

    This needs a session-level config, which is set on a cloned session to isolate other queries.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    return session.read.schema(POSTING_SCHEMA).parquet(folder.path)


def _build_postings(documents: DataFrame) -> DataFrame:
    """Sort each text's (token, position) pairs and emit one posting per run of equal tokens."""
    token_positions = transform(
        tokenize("text"),
        lambda token, pos: struct(token.alias("word"), pos.alias("at")),
    )
    sorted_tokens = with_computed(
        documents, placed=sort_array(token_positions)
    ).selectExpr("doc_no", "placed.word AS words", "placed.at AS places")
    run_bounds = (
        "filter(sequence(0, size(words)), n -> NOT get(words, n) <=> get(words, n - 1))"
    )
    return (
        with_computed(sorted_tokens, edges=expr(run_bounds))
        .select("*", posexplode("edges").alias("run", "start"))
        .filter("start < size(words)")
        .selectExpr(
            "get(words, start) AS token",
            "doc_no",
            "slice(places, start + 1, get(edges, run + 1) - start) AS positions",
        )
    )
