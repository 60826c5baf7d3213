"""Field filters, lookups and full-text search over stored messages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
)

from tonewatch import schemas
from tonewatch.jobs.term_index import TermIndex
from tonewatch.operators import fuzzy, search
from tonewatch.operators.ordered import split_into_ranges
from tonewatch.operators.relational import union_all
from tonewatch.sources.result_table import ResultTable
from tonewatch.sources.tables import (
    read_repartitioned,
    read_table,
    repartition_range_scan,
)
from tonewatch.workspace import new_scratch_path

_BATTERY_QUERY = "Battery charger, BATTERY!"
_MISTYPED_QUERY = "Batery phnoe"

# Japanese for "film", "battery", "station" and "new screen", the first query reversed, and a
# word from a space-delimited script.
_UNSPACED_QUERIES = ["映画", "電池", "駅", "新しい画面", "画映", "Battery"]


def filter_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-confidence negative posts and tweets from three weeks in January."""
    return search.filter_results(
        read_table(spark, data_dir, "scored_archive"),
        terms={"source": ["reddit", "twitter"], "sentiment": ["negative"]},
        time_range=(
            datetime(2024, 1, 8, tzinfo=UTC),
            datetime(2024, 1, 29, tzinfo=UTC),
        ),
        confidence_range=(0.8, 0.99),
    )


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored messages that contain the term "battery" or "charger"."""
    documents = read_table(spark, data_dir, "scored_archive")
    hits = search.match_text(documents, _BATTERY_QUERY)
    return hits.select("doc_no", "id", "sentiment", "matched", "has_all")


def indexed_text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``text_search``, using an inverted index instead of a text scan."""
    index = TermIndex(spark, new_scratch_path(spark, "terms"))
    index.add(read_repartitioned(spark, data_dir, "scored_archive"), "archive")
    return index.search(_BATTERY_QUERY).select(
        "doc_no", "id", "sentiment", "matched", "has_all"
    )


def indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the archive in three loads and run each saved search against the index.

    The last load is submitted twice to simulate a scheduler retry, but is applied only once.
    """
    index = TermIndex(spark, new_scratch_path(spark, "terms"))
    loads = split_into_ranges(
        read_table(spark, data_dir, "scored_archive"), "doc_no", 3
    )
    for load_idx in (0, 1, 2, 2):
        index.add(repartition_range_scan(loads[load_idx]), f"range-{load_idx}")
    hits = index.saved_search_hits(read_table(spark, data_dir, "saved_searches"))
    return hits.select(
        "search_name", "doc_no", "id", "sentiment", "matched", "occurrences"
    )


def saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and sentiment breakdown for each saved search."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.saved_search_hits(
        read_repartitioned(spark, data_dir, "scored_archive"), searches
    )


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant stored messages for each saved query."""
    searches = read_table(spark, data_dir, "saved_searches")
    return search.ranked_search(
        read_repartitioned(spark, data_dir, "scored_archive"), searches
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact phrase matches for each monitored topic, with a sentiment breakdown."""
    topics = read_table(spark, data_dir, "search_topics")
    return search.phrase_counts(
        read_repartitioned(spark, data_dir, "scored_archive"), topics
    )


def fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typo-tolerant hits for each saved search and for one misspelled query."""
    mistyped = search.create_single_search(spark, _MISTYPED_QUERY, "all")
    searches = read_table(spark, data_dir, "saved_searches").unionByName(mistyped)
    return fuzzy.fuzzy_search_hits(
        read_repartitioned(spark, data_dir, "scored_archive"), searches
    )


def unspaced_script_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate sample Japanese terms in stored texts that have no spaces between words."""
    queries = spark.range(1).select(explode(lit(_UNSPACED_QUERIES)).alias("query"))
    documents = read_repartitioned(spark, data_dir, "scored_archive")
    hits = search.match_phrases(documents, queries, by_script=True)
    return hits.select(
        "query", "doc_no", "id", "sentiment", "occurrences", "first_position"
    )


def result_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive and look up results for the most frequent and the latest id and author.

    An extra lookup changes the case of the top author's name to show lookups are case-sensitive.
    """
    table = ResultTable(spark, new_scratch_path(spark, "results"), schemas.DOCUMENT)
    table.append(read_repartitioned(spark, data_dir, "scored_archive"), "archive")
    lookups = {"other_case": table.lookup("user_id", "Wirefeed_Bot")}
    for field, suffix in (("id", "id"), ("user_id", "author")):
        key_stats = table.read().filter(isnotnull(field)).groupBy(field)
        key_stats = key_stats.agg(
            count("*").alias("docs"), F.max("doc_no").alias("last")
        )
        most_frequent = min_by(field, struct(-col("docs"), field))
        top_key, latest_key = key_stats.agg(
            most_frequent, max_by(field, "last")
        ).first()
        lookups[f"top_{suffix}"] = table.lookup(field, top_key)
        lookups[f"last_{suffix}"] = table.lookup(field, latest_key)
    tagged_dfs = [
        df.select(lit(name).alias("lookup"), "*") for name, df in lookups.items()
    ]
    return union_all(*tagged_dfs)
