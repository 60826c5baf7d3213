"""The built-in scorer: a weighted lexicon, evaluated entirely in the JVM."""

import json
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    pmod,
    struct,
    transform,
    try_element_at,
    when,
)

from tonewatch.functions.text import tokenize
from tonewatch.operators.relational import collect_if_small, with_computed

NEGATORS = ("not", "never")

# Every task holds the full lexicon in memory. This limit exceeds any language's vocabulary.
MAX_TERMS = 1_000_000


class LexiconScorer:
    """Sums the weights of a text's tokens, negating those that directly follow a negator.

    For the sum s, the label is its sign and the score is (|s| + 2) / (|s| + 4). A text with no
    matches scores 0.5, and one weak term scores 0.6, which does not exceed the default threshold.

    The lexicon is embedded in the expression as a single literal, so at any size scoring is a
    projection that needs no shuffle and works on both batch and streaming DataFrames.
    """

    def __init__(self, lexicon: DataFrame):
        hashed_terms = (
            lexicon.select("term", "weight").dropna().withColumn("hash", F.hash("term"))
        )
        entries = collect_if_small(hashed_terms, MAX_TERMS)
        if entries is None:
            raise ValueError(f"A lexicon may have at most {MAX_TERMS} terms")
        self._sum = _weight_sum_expression(entries)

    def predict(self, df: DataFrame, text: str) -> DataFrame:
        tokenized = df.withColumn("_tokens", tokenize(text))
        summed = with_computed(tokenized, _tone=self._sum).drop("_tokens")
        magnitude = F.abs("_tone")
        prediction = struct(
            when(col("_tone") >= 0, "POSITIVE").otherwise("NEGATIVE").alias("label"),
            ((magnitude + 2) / (magnitude + 4)).alias("score"),
            lit(None).cast("string").alias("error"),
        )
        return summed.withColumn("prediction", prediction).drop("_tone")


def _weight_sum_expression(entries) -> Column:
    """Build an expression that sums the signed weights of ``_tokens``.

    Spark map lookups are linear scans, so terms are hash-bucketed into as many small maps as
    there are terms. The optimizer constant-folds the JSON parsing of this hash table.
    """
    buckets = [Counter() for _ in range(len(entries) or 1)]
    for term, weight, term_hash in entries:
        buckets[term_hash % len(buckets)][term] += weight
    table = from_json(lit(json.dumps(buckets)), "array<map<string, bigint>>")

    def signed_weight(token: Column, idx: Column) -> Column:
        weight = try_element_at(
            get(table, pmod(F.hash(token), lit(len(buckets)))), token
        )
        return weight * when(get("_tokens", idx - 1).isin(*NEGATORS), -1).otherwise(1)

    weights = transform("_tokens", signed_weight)
    return aggregate(
        weights, lit(0).cast("bigint"), lambda acc, w: coalesce(acc + w, acc)
    )
