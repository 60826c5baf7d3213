"""Fuzzy search that tolerates typos in the query or the text.

Query terms are first expanded to similar vocabulary tokens with an equi-join on their deletion
neighbourhoods. Documents are then matched exactly against the expanded terms.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    levenshtein,
    lit,
    size,
    substring,
    when,
)

from tonewatch.functions.spelling import (
    deletion_variants,
    osa_distance,
    default_max_edits,
)
from tonewatch.functions.text import distinct_tokens
from tonewatch.operators.relational import with_computed
from tonewatch.operators.search import (
    SEARCH_FILTER_PREDICATE,
    rename_search_filters,
    filter_results,
    create_single_search,
)
from tonewatch.workspace import materialize

# Similar words have similar prefixes, so deletion variants use only a prefix of this length. This
# caps each word at 46 join keys for two edits without losing any matches.
KEY_CHARS = 9

_MAX_DEFAULT_EDITS = 2


def find_similar_tokens(
    query_terms: DataFrame, vocabulary: DataFrame, max_edits: int | None = None
) -> DataFrame:
    """Pair each ``wanted`` term with every similar ``token``, with their distance in ``edits``.

    ``max_edits`` applies to all terms. If omitted, each term uses its ``default_max_edits``.
    """
    if max_edits is not None and max_edits < 0:
        raise ValueError("max_edits cannot be negative")
    term = col("wanted")
    token = col("token")
    allowed_edits = col("allowed")
    max_distance = _MAX_DEFAULT_EDITS if max_edits is None else max_edits

    def explode_join_keys(word: Column, edits: Column) -> Column:
        return explode(deletion_variants(substring(word, 1, KEY_CHARS), edits)).alias(
            "key"
        )

    edit_limit = default_max_edits(term) if max_edits is None else lit(max_edits)
    distinct_terms = query_terms.select(term, edit_limit.alias("allowed")).distinct()
    candidates = (
        vocabulary.select(token, explode_join_keys(token, lit(max_distance)))
        .join(distinct_terms.select("*", explode_join_keys(term, allowed_edits)), "key")
        .filter(F.abs(length(term) - length(token)) <= allowed_edits)
        .filter(
            levenshtein(term, token, 2 * max_distance).between(0, 2 * allowed_edits)
        )
        .select(term, token, allowed_edits)
        .distinct()
    )
    with_distance = with_computed(candidates, edits=osa_distance(term, token))
    return with_distance.filter(col("edits") <= allowed_edits).drop("allowed")


def expand_searches(
    searches: DataFrame, vocabulary: DataFrame, max_edits: int | None = None
) -> DataFrame:
    """Return one row per saved search, ``wanted`` query term and similar vocabulary ``token``.

    The result is materialized so that Spark knows its size and can broadcast it if small enough.
    """
    query_terms = with_computed(
        rename_search_filters(searches), words=distinct_tokens("query")
    ).withColumns(
        {"needed": when(col("match_mode") == "and", size("words")).otherwise(1)}
    )
    query_terms = query_terms.withColumn("wanted", explode("words")).drop(
        "words", "query"
    )
    similar_tokens = find_similar_tokens(query_terms, vocabulary, max_edits)
    return materialize(query_terms.join(similar_tokens, "wanted"), "similar-words")


def match_expanded_searches(
    tokens: DataFrame, expanded: DataFrame, columns: list[str]
) -> DataFrame:
    """Match the output of ``expand_searches`` against one row per document and distinct ``token``.

    ``matched`` counts the query terms found in the document, and ``edits`` sums their minimum edit
    distances. The document ``columns`` are retained and must uniquely identify a document.
    """
    return (
        tokens.join(expanded, "token")
        .filter(SEARCH_FILTER_PREDICATE)
        .repartition(*columns)
        .groupBy("search_name", "needed", "wanted", *columns)
        .agg(F.min("edits").alias("edits"))
        .groupBy("search_name", "needed", *columns)
        .agg(
            count("*").cast("int").alias("matched"),
            F.sum("edits").cast("int").alias("edits"),
        )
        .filter("matched >= needed")
        .drop("needed")
    )


def fuzzy_search_hits(
    documents: DataFrame,
    searches: DataFrame,
    max_edits: int | None = None,
    columns: tuple[str, ...] = ("doc_no", "id", "sentiment"),
) -> DataFrame:
    """Return one row per saved search and matching document; see ``match_expanded_searches``.

    The texts are scanned twice, once to build the vocabulary. ``jobs.term_index`` avoids both scans.
    """
    tokens = documents.withColumn("token", explode(distinct_tokens("text")))
    expanded = expand_searches(searches, tokens.select("token").distinct(), max_edits)
    return match_expanded_searches(tokens, expanded, list(columns))


def match_fuzzy(
    documents: DataFrame,
    query: str,
    mode: Literal["any", "all"] = "any",
    max_edits: int | None = None,
    **filters,
) -> DataFrame:
    """Return documents that fuzzy-match any or all query terms, with ``matched`` and ``edits``.

    ``filters`` are passed to ``operators.search.filter_results``.
    """
    search = create_single_search(documents.sparkSession, query, mode)
    filtered = filter_results(documents, **filters)
    return fuzzy_search_hits(filtered, search, max_edits, tuple(filtered.columns)).drop(
        "search_name"
    )
