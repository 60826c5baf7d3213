"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. Results
are materialized as Parquet, so losing an executor never recomputes an earlier stage. All stages
but the last preserve the schema of ``docs`` and keep ``n_chars`` in sync with the text. The first
stage drops null and empty texts; see each operator's docstring for how it handles these and other
edge cases. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, monotonically_increasing_id, struct

from tonewatch.llm import language, mixing, pre_tokens, queries, repeats, simhash
from tonewatch.sources.tables import repartition_scan
from tonewatch.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous.

    The model is trained on documents with a ``lang`` label. If there are none, no document is
    treated as ambiguous.
    """
    return language.keep_identified(
        repartition_scan(docs), language.train_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and passages, keeping the first occurrence. Documents may become empty."""
    deduped_df = repeats.remove_repeats(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_row = col("row").withField("text", col("text"))
    return _recompute_n_chars(
        deduped_df.select(updated_row.alias("row")).select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, including each document at most twice.

    Rows within each output file are sorted in schedule order.
    """
    mix = mixing.mix_sources(
        docs, queries.SOURCE_WEIGHTS, queries.MIX_BUDGET, queries.MAX_REPEATS
    )
    return _recompute_n_chars(mixing.apply_mix(docs, mix))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece token IDs and verify the round trip.

    ``position`` increases with the stored order of the mix, which is the training order.
    """
    indexed_df = docs.select(
        "doc_id", "text", monotonically_increasing_id().alias("position")
    )
    return queries.tokenize_documents(repartition_scan(indexed_df), "position")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each in the shared directory."""
    # Fail fast if the tokenizer file is missing, rather than hours later in the last stage.
    pre_tokens.resolve_tokenizer_path().stat()
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
