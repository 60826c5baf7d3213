"""Filters and full-text search over stored documents.

Multiple queries are evaluated in one pass by joining them to the documents with a token as the
join key. Each (document, query) pair is emitted once and checked row by row, so no aggregation by
document is needed. Spark broadcasts the queries when their measured size is small enough.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    avg,
    col,
    count,
    exists,
    explode,
    forall,
    get,
    isnotnull,
    length,
    lit,
    ln,
    lower,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from tonewatch import schemas
from tonewatch.functions.fields import label_counts
from tonewatch.functions.text import distinct_tokens, tokenize
from tonewatch.operators.relational import top_per_group, with_computed
from tonewatch.workspace import materialize

# Standard BM25 parameters: term frequency saturation and document length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75

# Applies a saved search's optional filters to a document; see ``rename_search_filters``.
SEARCH_FILTER_PREDICATE = """(only_source IS NULL OR source = only_source)
    AND (only_sentiment IS NULL OR sentiment = only_sentiment)
    AND (from_ts IS NULL OR timestamp >= from_ts)
    AND (to_ts IS NULL OR timestamp < to_ts)
    AND (min_confidence IS NULL OR confidence >= min_confidence)"""


def filter_results(
    documents: DataFrame,
    terms: Mapping[str, Sequence[str]] | None = None,
    time_range: tuple[datetime | None, datetime | None] = (None, None),
    confidence_range: tuple[float | None, float | None] = (None, None),
) -> DataFrame:
    """Filter documents by allowed field values, time range and confidence range.

    Ranges are half-open, ``[start, end)``, and a bound of None means unbounded. All predicates
    are pushed down to the scan.
    """
    for field, values in (terms or {}).items():
        documents = documents.filter(col(field).isin(*values))
    for field, (start, end) in {
        "timestamp": time_range,
        "confidence": confidence_range,
    }.items():
        if start is not None:
            documents = documents.filter(col(field) >= start)
        if end is not None:
            documents = documents.filter(col(field) < end)
    return documents


def match_text(
    documents: DataFrame, query: str, mode: Literal["any", "all"] = "any"
) -> DataFrame:
    """Return documents matching any or all query tokens, adding ``matched`` and ``has_all``."""
    if mode not in ("any", "all"):
        raise ValueError(f"mode is 'any' or 'all', not {mode!r}")
    query_tokens = distinct_tokens(lit(query))
    # Prefilter by substring: it is far cheaper than tokenizing and eliminates most documents.
    candidates = documents.filter(
        exists(query_tokens, lambda token: lower("text").contains(token))
    )
    with_counts = with_computed(
        candidates, matched=size(array_intersect(tokenize("text"), query_tokens))
    )
    hits = with_counts.filter("matched > 0").withColumn(
        "has_all", col("matched") == size(query_tokens)
    )
    return hits.filter("has_all") if mode == "all" else hits


def match_queries(
    documents: DataFrame, queries: DataFrame, need_all: Column
) -> DataFrame:
    """Return one row per matching (document, query) pair, with the columns of both.

    All query tokens must match where ``need_all`` is true; otherwise any one token is enough.
    """
    parsed = with_computed(
        queries, _wanted=distinct_tokens("query"), _need_all=need_all
    )
    join_tokens = when(col("_need_all"), _anchor_token("_wanted")).otherwise(
        col("_wanted")
    )
    pairs = _join_on_token(documents, parsed, join_tokens)
    matched_tokens = array_intersect("_wanted", "_tokens")
    # Match-any queries join on every token, so deduplicate by keeping only the first matched one.
    is_match = when(
        col("_need_all"), size(matched_tokens) == size("_wanted")
    ).otherwise(get(matched_tokens, 0) == col("_token"))
    return pairs.filter(is_match).select(*documents.columns, *queries.columns)


def match_topics(tweets: DataFrame, topics: DataFrame) -> DataFrame:
    """Join each tweet to the topics whose tokens all appear in it, with the topic as ``query``."""
    return match_queries(tweets, topics.select("query"), need_all=lit(True))


def create_single_search(
    spark: SparkSession, query: str, mode: Literal["any", "all"]
) -> DataFrame:
    """Create a single-row saved search DataFrame for ``query``, with no name or filters."""
    if mode not in ("any", "all"):
        raise ValueError(f"mode is 'any' or 'all', not {mode!r}")
    values = {"query": query, "match_mode": "and" if mode == "all" else "or"}
    fields = DataType.fromDDL(schemas.SAVED_SEARCH)
    return spark.range(1).select(
        *[
            lit(values.get(field.name)).cast(field.dataType).alias(field.name)
            for field in fields
        ]
    )


def rename_search_filters(searches: DataFrame) -> DataFrame:
    """Rename saved search filter columns to avoid name collisions when joined to documents."""
    return searches.withColumnsRenamed(
        {"source": "only_source", "sentiment": "only_sentiment"}
    )


def saved_search_hits(documents: DataFrame, searches: DataFrame) -> DataFrame:
    """Return hits, sentiment counts and latest hit time per saved search, even with no hits."""
    matches = match_queries(
        documents, rename_search_filters(searches), need_all=col("match_mode") == "and"
    )
    hits = matches.filter(SEARCH_FILTER_PREDICATE)
    counts = hits.groupBy("search_name").agg(
        count("*").alias("hits"),
        *label_counts("positive", "negative"),
        F.max("timestamp").alias("latest"),
    )
    return searches.select("search_name").join(counts, "search_name", "left").fillna(0)


def match_phrases(
    documents: DataFrame, queries: DataFrame, by_script: bool = False
) -> DataFrame:
    """Return one row per (document, ``query``) exact phrase match, with the columns of both.

    ``occurrences`` includes overlapping matches, and ``first_position`` is the zero-based token
    offset of the first match. ``by_script`` matches words inside Chinese and Japanese sentences
    as character sequences; see ``tokenize``.
    """
    phrases = with_computed(queries, _phrase=tokenize("query", by_script))
    boundary_checks = [
        array_contains("_tokens", try_element_at("_phrase", lit(pos)))
        for pos in (1, -1)
    ]
    pairs = _join_on_token(documents, phrases, _anchor_token("_phrase"), by_script)

    def match_phrase_at(token: Column, pos: Column) -> Column:
        ngram = F.slice("_tokens", pos + 1, size("_phrase"))
        return when((token == get("_phrase", 0)) & (ngram == col("_phrase")), pos)

    start_positions = array_compact(transform("_tokens", match_phrase_at))
    candidates = with_computed(
        pairs.filter(boundary_checks[0] & boundary_checks[1]), _starts=start_positions
    )
    return candidates.filter(size("_starts") > 0).select(
        *documents.columns,
        *queries.columns,
        size("_starts").cast("bigint").alias("occurrences"),
        get("_starts", 0).alias("first_position"),
    )


def match_phrase(
    documents: DataFrame, query: str, by_script: bool = False
) -> DataFrame:
    """Return the documents that contain the given phrase; see ``match_phrases``."""
    # Prefilter by substring: it is far cheaper than tokenizing and eliminates most documents.
    contains_all = forall(
        tokenize(lit(query), by_script), lambda token: lower("text").contains(token)
    )
    phrase = documents.sparkSession.range(1).select(lit(query).alias("query"))
    return match_phrases(documents.filter(contains_all), phrase, by_script).drop(
        "query"
    )


def phrase_counts(
    documents: DataFrame, topics: DataFrame, by_script: bool = False
) -> DataFrame:
    """Count each topic's exact phrase occurrences, matching documents and sentiment labels."""
    matches = match_phrases(documents, topics.select("query"), by_script)
    counts = matches.groupBy("query").agg(
        count("*").alias("docs"),
        F.sum("occurrences").alias("occurrences"),
        *label_counts("positive", "negative"),
    )
    return topics.select("query").join(counts, "query", "left").fillna(0)


def ranked_search(documents: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` documents per search by BM25 score (Robertson and Zaragoza, 2009).

    Documents are tokenized once. Only the postings for query terms are materialized, plus one
    row per document to compute the corpus size and average document length.
    """
    terms = searches.select(
        "search_name", explode(distinct_tokens("query")).alias("token")
    )
    query_tokens = terms.select("token").distinct().withColumn("searched", lit(True))
    doc_tokens = with_computed(
        documents.select("doc_no", "text"), tokens=tokenize("text")
    ).select(
        "doc_no", "tokens", posexplode(array_distinct("tokens")).alias("at", "token")
    )
    term_frequency = size(F.filter("tokens", lambda token: token == col("token")))
    index_rows = materialize(
        doc_tokens.join(query_tokens, "token", "left")
        .filter("searched OR at = 0")
        .select(
            "doc_no",
            (col("at") == 0).alias("first"),
            size("tokens").alias("length"),
            when(col("searched"), col("token")).alias("token"),
            when(col("searched"), term_frequency).alias("tf"),
        ),
        "postings",
    )
    num_docs, avg_doc_length = (
        index_rows.filter("first").agg(count("*"), avg("length")).first()
    )
    postings = index_rows.filter(isnotnull("token"))

    doc_frequency = count("*")
    idf = postings.groupBy("token").agg(
        ln(1 + (num_docs - doc_frequency + 0.5) / (doc_frequency + 0.5)).alias("idf")
    )
    tf = col("tf")
    norm = BM25_K1 * (
        1 - BM25_B + BM25_B * col("length") / lit(avg_doc_length).cast("double")
    )
    scores = (
        postings.join(materialize(terms.join(idf, "token"), "terms"), "token")
        .groupBy("search_name", "doc_no")
        .agg(F.sum(col("idf") * tf * (BM25_K1 + 1) / (tf + norm)).alias("score"))
    )
    top_k = top_per_group(
        scores, ["search_name"], [F.round("score", 6).desc(), "doc_no"], k
    )
    return top_k.select("search_name", "rank", "doc_no", "score")


def _anchor_token(tokens_col: str) -> Column:
    """Return a query's join key as a one-element array: its longest token, usually the rarest."""
    by_length = transform(
        tokens_col, lambda token: struct(length(token), token.alias("word"))
    )
    return array_compact(array(array_max(by_length)["word"]))


def _join_on_token(
    documents: DataFrame,
    queries: DataFrame,
    join_tokens: Column,
    by_script: bool = False,
) -> DataFrame:
    tokenized = with_computed(documents, _tokens=tokenize("text", by_script))
    doc_tokens = tokenized.withColumn("_token", explode(array_distinct("_tokens")))
    return doc_tokens.join(queries.withColumn("_token", explode(join_tokens)), "_token")
