"""Tests for the language and toxicity classifiers, evaluated on held-out rows."""

import math
import random
import re
import string
from functools import reduce
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    SYLLABLES,
    docs,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, physical_plan, rows
from tonewatch.llm import ngrams
from tonewatch.llm.language import (
    LanguageModel,
    codewords,
    filter_identified_languages,
    keep_identified,
    train_language_model,
)
from tonewatch.llm.sampling import balanced_sample
from tonewatch.llm.toxicity import score_toxicity, train_toxicity_model

LABEL_SCHEMA = "doc_id long, toxic int"
LANGUAGE_PAIRS = list(product(SYLLABLES, repeat=2))

# Invented words that stand in for insults.
INSULTS = ["grumblewort", "snarfhead", "blightbrain"]


@pytest.fixture(scope="module")
def languages(spark):
    labeled_docs = [
        {"text": generate_text(n, 40, lang), "lang": lang}
        for lang in SYLLABLES
        for n in range(40)
    ]
    edge_cases = [
        {"text": generate_text(1, 40)},
        {"text": None, "lang": "dd"},
        {"text": "12", "lang": "dd"},
    ]
    return train_language_model(docs(spark, *labeled_docs, *edge_cases))


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [
        generate_toxic_text(n, INSULTS) if n % 5 == 0 else generate_text(n, 80)
        for n in range(1, 401)
    ]
    labels = [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in range(1, 401)]
    edge_cases = [{"doc_id": 1}, {"toxic": 1}, {"doc_id": 999, "toxic": 1}, labels[4]]
    return train_toxicity_model(
        docs(spark, *texts, None), make_df(spark, LABEL_SCHEMA, *labels, *edge_cases)
    )


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    tokens = words(rng, 80) + rng.choices(insults, k=3)
    return " ".join(rng.sample(tokens, len(tokens)))


def test_ngrams_respect_word_boundaries_regardless_of_window_size(monkeypatch):
    hasher = ngrams.NgramHasher(2, 4, bits=20)
    baseline = hasher.counts("Ab, cde ab")
    assert (
        baseline[1].sum() == 2 * (3 + 2 + 1) + (4 + 3 + 2) and len(baseline[0]) == 6 + 9
    )
    monkeypatch.setattr(ngrams, "_WINDOW_CHARS", 5)
    assert np.array_equal(hasher.counts("cde ab ab"), baseline)


def reference_ngram_buckets(
    text: str, char_class: str, lengths: range, bits: int
) -> list[int]:
    """Return the hash bucket of each word's character n-grams, without vectorization."""
    buckets = []
    for word in re.findall(f"[{char_class}\x80-\U0010ffff]+", text.lower()):
        for ngram in [
            f" {word} "[i : i + n] for n in lengths for i in range(len(word) + 3 - n)
        ]:
            hash_value = reduce(
                lambda acc, c: (acc ^ ord(c)) * 0x9E3779B1 % 2**32, ngram, 0
            )
            buckets.append(hash_value >> (32 - bits))
    return buckets


def test_language_predictions_match_reference_decoder(spark, languages):
    texts = [
        f"{generate_text(n, 1 + n % 4, a)} {generate_text(n, 2, b)}"
        for n, (a, b) in enumerate(LANGUAGE_PAIRS)
    ]
    predictions = rows(
        filter_identified_languages(docs(spark, *texts), languages),
        "doc_id",
        "lang_pred",
        "score",
    )
    for text, (_, language, score) in zip(texts, predictions, strict=True):
        buckets = reference_ngram_buckets(text, "a-z", range(2, 5), 16)
        margins = (
            sum(languages.weights[bucket].astype(float) for bucket in buckets)
            / len(buckets) ** 0.5
        )
        likelihoods = {
            lang: math.prod(
                (1 + math.exp(-b * m)) ** -t
                for b, m, t in zip(codeword, margins, bit_weights)
            )
            for lang, codeword, bit_weights in zip(
                languages.languages, languages.codewords, languages.trust
            )
        }
        assert language == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[language] / sum(likelihoods.values()), abs=1e-4
        )


def test_toxicity_score_matches_softmax_of_mean_embedding(spark, toxicity):
    texts = [
        generate_toxic_text(1, INSULTS),
        generate_toxic_text(2, ["snarf4head"]),
        generate_text(3, 9),
        "É",
    ]
    docs_df = docs(spark, *texts)
    scores = rows(score_toxicity(docs_df.union(docs_df), toxicity), "doc_id", "score")
    assert scores[::2] == scores[1::2]
    embeddings = dict(zip(toxicity.subwords.tolist(), toxicity.vectors))
    for text, (_, score) in zip(texts, scores[::2], strict=True):
        buckets = reference_ngram_buckets(text, "a-z0-9", range(3, 7), 20)
        mean = sum((embeddings.get(bucket, 0) for bucket in buckets), np.zeros(8)) / (
            len(buckets) + 400
        )
        exp_logits = np.exp(mean @ toxicity.output + toxicity.bias)
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_sample_is_bounded_balanced_and_deterministic(spark):
    labeled_df = spark.range(5000).selectExpr(
        "id", "if(id < 7, 'rare', if(id > 9, 'usual', null)) label"
    )
    sample_df, counts = balanced_sample(labeled_df, "id", 100)
    assert counts == {"rare": 7, "usual": 4990}
    assert rows(sample_df.groupBy("label").count()) == [("rare", 7), ("usual", 50)]
    assert rows(balanced_sample(labeled_df.repartition(3), "id", 100)[0]) == rows(
        sample_df
    )
    assert (
        balanced_sample(labeled_df.withColumn("id", lit(1)), "id", 20_000)[0].count()
        == 2
    )


@pytest.mark.parametrize("count", [2, 4, 6, 7, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(count):
    codebook = codewords(count)
    distances = (codebook[:, None] != codebook).sum(axis=2)[~np.eye(count, dtype=bool)]
    assert (
        distances.min() >= codebook.shape[1] / 4
        and (np.ptp(codebook, axis=0) == 2).all()
    )


def test_decode_corrects_single_bit_error_and_ignores_zero_weight_bit():
    codebook = codewords(4)
    uniform_model = LanguageModel(
        tuple("abcd"), codebook, np.empty(0), np.ones(codebook.shape)
    )
    for bit in range(codebook.shape[1]):
        assert (
            uniform_model.decode(np.where(np.arange(7) == bit, -3, 3) * codebook[2])[0]
            == "c"
        )
    outlier_margins = np.where(np.arange(7) == 0, -50, 1) * codebook[2]
    masked_model = LanguageModel(
        uniform_model.languages,
        codebook,
        uniform_model.weights,
        np.where(np.arange(7), uniform_model.trust, 0),
    )
    assert (
        uniform_model.decode(outlier_margins)[0],
        masked_model.decode(outlier_margins)[0],
    ) == ("a", "c")
    assert uniform_model.decode(np.zeros(7)) == ("a", 0.25, 0)


def test_identifies_language_of_unseen_short_texts(spark, languages):
    unseen_docs = [
        {"text": generate_text(n, 4, lang), "lang": lang}
        for lang in SYLLABLES
        for n in range(50, 80)
    ]
    predictions_df = filter_identified_languages(docs(spark, *unseen_docs), languages)
    assert languages.languages == tuple(SYLLABLES)
    assert (
        predictions_df.filter(
            "lang = lang_pred AND score BETWEEN 0.5 AND 1 AND NOT ambiguous"
        ).count()
        == 90
    )
    assert "Exchange" not in physical_plan(predictions_df)


def test_language_identification_handles_edge_cases(spark, languages):
    mostly_cc = f"{generate_text(1, 20_000)} {generate_text(2, 60_000, 'cc')}"
    docs_df = docs(
        spark, None, "", "12 ?! 😊", "漢字", mostly_cc, {"doc_id": 5, "text": mostly_cc}
    )
    docs_df = with_conflicting_columns(docs_df, "score", "lang_pred")
    predictions = rows(
        filter_identified_languages(docs_df, languages),
        "doc_id",
        "lang_pred",
        "ambiguous",
        "score",
    )
    assert predictions[:3] == [(n, "und", False, 0.0) for n in (1, 2, 3)]
    assert (
        predictions[3][2]
        and [row[:3] for row in predictions[4:]] == [(5, "cc", False)] * 2
    )
    assert (
        rows(keep_identified(docs_df, languages), "doc_id", "score")
        == [(5, "mine")] * 2
    )
    assert rows(filter_identified_languages(docs(spark), languages)) == []


def test_language_model_handles_one_or_zero_languages(spark):
    monolingual_model = train_language_model(
        docs(spark, {"text": "some words", "lang": "en"})
    )
    assert rows(
        filter_identified_languages(docs(spark, "x"), monolingual_model),
        "lang_pred",
        "score",
    ) == [("en", 1.0)]
    empty_model = train_language_model(docs(spark))
    assert rows(
        filter_identified_languages(docs(spark, "x"), empty_model), "lang_pred"
    ) == [("und",)]


def test_toxicity_model_separates_misspelled_insults_from_clean_text(spark, toxicity):
    misspellings = ["grumblew0rt", "snarfheadd", "BLIGHTBRANE"]
    unseen_texts = [
        generate_toxic_text(n, misspellings) if n % 2 else generate_text(n, 80)
        for n in range(501, 601)
    ]
    scored_df = score_toxicity(docs(spark, *unseen_texts), toxicity)
    assert scored_df.filter(col("predicted") == col("doc_id") % 2).count() >= 98


def test_toxicity_model_learns_large_insult_vocabulary(spark):
    # Random strings stand in for insults.
    rng = random.Random(4)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(300)]
    toxic_texts = [
        f"{generate_text(n, 40)} {' '.join(insults[n % 30 :: 30])}" for n in range(300)
    ]
    clean_texts = [generate_text(n, 50) for n in range(300, 1200)]
    labels = [{"doc_id": n + 1, "toxic": int(n < 300)} for n in range(1200)]
    model = train_toxicity_model(
        docs(spark, *toxic_texts, *clean_texts), make_df(spark, LABEL_SCHEMA, *labels)
    )
    unseen_df = docs(
        spark, *[generate_text(2000, 40) + f" {insult}" * 10 for insult in insults]
    )
    assert len(model.subwords) > 6000
    assert score_toxicity(unseen_df, model).filter("predicted = 1").count() == 300


def test_toxicity_scoring_handles_edge_cases(spark, toxicity):
    toxic_suffix_text = f"{generate_text(1, 30_000)} {' '.join(INSULTS * 600)}"
    docs_df = with_conflicting_columns(
        docs(spark, None, "", toxic_suffix_text, {"doc_id": None, "text": ""}), "score"
    )
    null_id_row, null_text_row, empty_row, long_row = rows(
        score_toxicity(docs_df, toxicity), "doc_id", "score", "predicted"
    )
    assert (
        null_id_row[1:] == null_text_row[1:] == empty_row[1:]
        and 0 < null_text_row[1] < 0.3
        and long_row[2] == 1
    )
    assert rows(score_toxicity(docs(spark), toxicity)) == []


@pytest.mark.parametrize("labels, predicted", [([], 0), ([0], 0), ([1], 1)])
def test_toxicity_model_handles_fewer_than_two_classes(spark, labels, predicted):
    labels_df = make_df(
        spark, LABEL_SCHEMA, *[{"doc_id": 1, "toxic": label} for label in labels]
    )
    model = train_toxicity_model(docs(spark, "a text"), labels_df)
    assert rows(score_toxicity(docs(spark, "other"), model), "predicted") == [
        (predicted,)
    ]
