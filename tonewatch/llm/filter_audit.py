"""Measure what each document filter removes under every possible filter order.

Each document is reduced to a bitmask of the filters it fails, and documents are counted per mask.
Statistics for every order are derived from those few counts, so each text is evaluated only once.
"""

import json
from collections.abc import Callable, Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    from_json,
    inline,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    when,
    xxhash64,
)

from tonewatch.functions.text import text_digest
from tonewatch.operators.relational import with_computed
from tonewatch.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Predicate over a document's text and word array. True means the document fails the filter.
Filter = Callable[[Column, Column], Column]

# Letter of the deduplication filter, which fails a document if a smaller doc_id has the same text.
DUPLICATE_FILTER = "E"

# Seven filters have 5,040 permutations.
MAX_FILTERS = 7

# Duplicates of a text get one salt per COPY_BYTES_PER_SALT bytes of total size, up to MAX_SALTS.
COPY_BYTES_PER_SALT = 1 << 20
MAX_SALTS = 1 << 16

_ROW_BYTES = 64
_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, own: int, earlier: int>>"


def too_short(text: Column, words: Column) -> Column:
    return F.size(words) < 200


def repetitive(text: Column, words: Column) -> Column:
    return 100 * F.size(array_distinct(words)).cast("long") < 50 * F.size(words).cast(
        "long"
    )


def shouting(text: Column, words: Column) -> Column:
    uppercase_count = regexp_count(text, lit("[A-Z]"))
    return 100 * uppercase_count.cast("long") > 3 * length(text).cast("long")


def has_markup(text: Column, words: Column) -> Column:
    return text.rlike("[#$%&*|]")


FILTERS = {"A": too_short, "B": repetitive, "C": shouting, "D": has_markup}


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter] = FILTERS,
    part: str = "lang",
) -> DataFrame:
    """Audit ``filters`` and ``DUPLICATE_FILTER`` per ``part``, ``filter_order`` and ``step``.

    Each row counts the documents ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    its filter but were already removed) and ``unique_fails`` (fail only its filter). ``good_lost``
    and ``toxic_lost`` count removed documents whose ``labels`` have quality 1 and toxic 1
    respectively. ``shapley`` sums the filter's removals over all orders, which equals its Shapley
    value times the number of orders.

    Rows with zero counts are included. See ``compute_failure_masks`` for edge case handling.
    """
    letters = [*filters, DUPLICATE_FILTER]
    if len(letters) > MAX_FILTERS or sorted(letters) != sorted(set("".join(letters))):
        raise ValueError(
            f"Name under {MAX_FILTERS} filters, each by a letter but {DUPLICATE_FILTER}."
        )
    steps = inline(
        from_json(lit(json.dumps(_enumerate_filter_steps(letters))), _STEPS_SCHEMA)
    )
    fail_mask = col("failed")
    step_bit = col("own")
    prior_mask = col("earlier")
    fails_step = fail_mask.bitwiseAND(step_bit) > 0
    fails_prior = fail_mask.bitwiseAND(prior_mask) > 0

    def sum_if(alias: str, condition: Column, column: str = "docs") -> Column:
        return F.sum(when(condition, col(column)).otherwise(0)).alias(alias)

    counts = (
        count_by_failure_set(docs, labels, filters, part)
        .select("*", steps)
        .groupBy("part", "filter_order", "step", "own")
        .agg(
            sum_if("kept", ~fails_step & ~fails_prior),
            sum_if("removed", fails_step & ~fails_prior),
            sum_if("redundant", fails_step & fails_prior),
            sum_if("unique_fails", fail_mask == step_bit),
            sum_if("good_lost", fails_step & ~fails_prior, column="good"),
            sum_if("toxic_lost", fails_step & ~fails_prior, column="toxic"),
        )
    )
    shapley = F.sum("removed").over(Window.partitionBy("part", "own"))
    return counts.withColumn("shapley", shapley).drop("own")


def count_by_failure_set(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Filter] = FILTERS,
    part: str = "lang",
    digest: Callable[[Column], Column] = text_digest,
) -> DataFrame:
    """Count all (``docs``), ``good`` and ``toxic`` documents per ``part`` and ``failed`` bitmask.

    A label applies if any of the document's rows in ``labels`` sets it. Null ids have no labels.
    """
    label_flags = labels.groupBy("doc_id").agg(
        bool_or(col("quality") == 1).alias("good"),
        bool_or(col("toxic") == 1).alias("toxic"),
    )
    label_counts = [
        F.sum(when(col(label), col("docs")).otherwise(0)).alias(label)
        for label in ("good", "toxic")
    ]
    return (
        compute_failure_masks(docs, filters, part, digest)
        .join(label_flags, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.sum("docs").alias("docs"), *label_counts)
    )


def compute_failure_masks(
    docs: DataFrame,
    filters: Mapping[str, Filter] = FILTERS,
    part: str = "lang",
    digest: Callable[[Column], Column] = text_digest,
) -> DataFrame:
    """Compute the bitmask of ``failed`` filters per ``doc_id``, text ``hash`` and ``part``.

    Bit n is the n-th filter, and the next bit is ``DUPLICATE_FILTER``, which is evaluated across
    the whole table. A mask of 0 means all filters passed. Texts are never truncated. A null text or
    part is treated as empty, and a null filter result counts as a pass. Repeated rows are counted
    in ``docs`` but share an id, so they are not flagged as duplicates of each other. Null ids are
    excluded from duplicate detection. Other columns are ignored. Empty input returns no rows.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    texts = docs.select(
        "doc_id",
        coalesce(col(part).cast("string"), lit("")).alias("part"),
        text.alias("text"),
    )
    tokenized = with_computed(
        texts, words=regexp_extract_all("text", lit(WORD_PATTERN), 0)
    )
    bits = [
        when(predicate(col("text"), col("words")), 1 << bit).otherwise(0)
        for bit, predicate in enumerate(filters.values())
    ]
    text_hash = digest(col("text")).alias("hash")
    size = (octet_length("text") + _ROW_BYTES).alias("size")
    masks = tokenized.select(
        "doc_id", "part", text_hash, size, sum(bits, lit(0)).alias("failed")
    )
    masks = materialize(masks, "judged")

    key_cols = ["doc_id", "hash", "part"]
    duplicates = _find_duplicates(texts, masks, text_hash)
    failures = masks.select(*key_cols, "failed", lit(1).alias("docs")).union(
        duplicates.select(*key_cols, lit(1 << len(filters)), lit(0))
    )
    return failures.groupBy(*key_cols).agg(
        bit_or("failed").alias("failed"), F.sum("docs").alias("docs")
    )


def _find_duplicates(
    texts: DataFrame, masks: DataFrame, text_hash: Column
) -> DataFrame:
    """Return rows that have the same hash and text as a row with a smaller id.

    Texts are compared only when several ids share their hash. Checking against each text's minimum
    id is sufficient, so the right side of the join has one row per text, avoiding a pairwise
    blowup. Heavily duplicated texts are salted against skew, with that row replicated to each salt.
    """
    id_bucket = pmod(xxhash64("doc_id"), lit(MAX_SALTS))
    shared_hashes = (
        masks.groupBy("hash")
        .agg(
            (F.min("doc_id") < F.max("doc_id")).alias("shared"),
            least(ceil(F.sum("size") / COPY_BYTES_PER_SALT), lit(MAX_SALTS)).alias(
                "salts"
            ),
            collect_set(id_bucket).alias("lanes"),
        )
        .filter("shared")
        .select("hash", "salts", explode("lanes").alias("lane"))
    )
    candidate_keys = masks.withColumn("lane", id_bucket).join(
        shared_hashes, ["hash", "lane"]
    )
    candidate_keys = candidate_keys.select("doc_id", "hash", "salts").distinct()
    # The candidate set grows with the corpus, so force a sort-merge join rather than a broadcast.
    candidates = texts.join(candidate_keys.hint("merge"), "doc_id").withColumn(
        "own_hash", text_hash
    )
    candidates = materialize(
        candidates.filter("own_hash = hash").drop("own_hash"), "suspect-texts"
    )

    salted = candidates.withColumn("salt", id_bucket % col("salts"))
    min_ids = (
        candidates.groupBy("hash", "text", "salts")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
    )
    join_condition = expr(
        "a.hash = b.hash AND a.salt = b.salt AND a.text = b.text AND b.doc_id < a.doc_id"
    )
    return salted.alias("a").join(min_ids.alias("b"), join_condition, "left_semi")


def _enumerate_filter_steps(letters: list[str]) -> list[dict]:
    """List each order's steps with the filter's bit (``own``) and a mask of ``earlier`` filters."""
    bit_by_letter = {letter: 1 << index for index, letter in enumerate(letters)}
    return [
        {
            "filter_order": "".join(order),
            "step": index + 1,
            "own": bit_by_letter[letter],
            "earlier": sum(map(bit_by_letter.get, order[:index])),
        }
        for order in permutations(letters)
        for index, letter in enumerate(order)
    ]
