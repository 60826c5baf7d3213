"""Queries that run each operator over full tables, with the signature (spark, data_dir).

``data_dir`` holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` as Parquet.
Queries that can be expressed in SQL have a ``.sql`` file of the same name next to this module.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
)

from tonewatch.llm import (
    filter_audit,
    hamming_search,
    language,
    lexical_search,
    mixing,
    nn_descent,
    pieces,
    pre_tokens,
    repeats,
    simhash,
    token_counts,
    toxicity,
    urls,
    web_text,
)
from tonewatch.sources import files
from tonewatch.sources.tables import repartition_scan, get_table_path

SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2

# Source weights (cycled over the sources in name order) and the size of the mix.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component at cosine similarity >= 0.98 within its label."""
    return nn_descent.find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.98
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages across the corpus, keeping the first occurrence."""
    docs = _read_texts(spark, data_dir)
    removed_chars = aggregate(
        "removed_spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return repeats.remove_repeats(docs).withColumn(
        "removed_chars", removed_chars.cast("long")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = _in_fold(1, of=3)
    model = language.train_language_model(
        read(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = language.filter_identified_languages(
        _read_texts(spark, data_dir), model
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    held_out = _in_fold(2, of=4)
    labels = read(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity_model(read(spark, data_dir, "documents"), labels)
    scored = toxicity.score_toxicity(_read_texts(spark, data_dir), model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and position in the mix, with its source's target."""
    docs = read(spark, data_dir, "documents")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS).usage()


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 50th vector by Hamming distance on sign bits."""
    code = hamming_search.sign_code(col("embedding"))
    codes = (
        read(spark, data_dir, "embeddings").select("vec_id", code).toDF("id", "code")
    )
    return hamming_search.find_nearest_codes(codes.filter("id % 50 = 0"), codes, k=10)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return tokenize_documents(_read_texts(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        _read_texts(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = web_text.extract_main_text(
        repartition_scan(read(spark, data_dir, "pages"))
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a tree-based model.

    The model is trained on ``url_labels`` (url, label) if that table exists, and on weak labels
    otherwise. ``held_out`` sites are excluded from training.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    if files.exists(spark, get_table_path(data_dir, "url_labels")):
        labelled = read(spark, data_dir, "url_labels")
    else:
        labelled = urls.weak_labels(pages, URL_RULES)
    model = urls.train_url_model(labelled.filter(~urls.is_held_out()))
    predictions = urls.classify_urls(pages, model, URL_RULES).withColumn(
        "held_out", urls.is_held_out()
    )
    return predictions.select(
        "page_id", "host", "path", "rule", "verdict", "risk", "held_out"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those over a 4,096-token context limit."""
    return token_counts.count_tokens(
        _read_texts(spark, data_dir), pre_tokens.load_counter(), limit=4096
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve the top 10 documents for each benchmark item by lexical search."""
    index = lexical_search.build_index(_read_texts(spark, data_dir))
    return lexical_search.search(index, read(spark, data_dir, "benchmark"), k=10)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five quality filters remove per language, for all 120 filter orderings."""
    docs = repartition_scan(
        read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    )
    return filter_audit.audit_filters(docs, read(spark, data_dir, "labels"))


def tokenize_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Tokenize with the default model; return doc_id, ids, n_tokens, round_trip and ``extra_cols``."""
    encoded = pieces.encode_pieces(docs, pieces.PieceModel(), verify=True)
    token_count = coalesce(array_size("ids"), lit(0)).cast("long")
    return encoded.select(
        "doc_id", "ids", token_count.alias("n_tokens"), "round_trip", *extra_cols
    )


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(read(spark, data_dir, "documents").select("doc_id", "text"))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
