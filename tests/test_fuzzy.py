"""Tests for fuzzy search and for phrase search in scripts written without spaces."""

import random
import re
from functools import cache

import pytest
from pyspark.sql.functions import col, lit, sort_array

from tests.support import column, documents, make_df, physical_plan, rows
from tonewatch.functions.spelling import deletion_variants, osa_distance
from tonewatch.functions.text import tokenize
from tonewatch.jobs.term_index import TermIndex
from tonewatch.operators.fuzzy import match_fuzzy, find_similar_tokens
from tonewatch.operators.search import match_phrase, match_text


@cache
def distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


def generate_words_with_typos(seed: int) -> list[str]:
    """Generate random words from a small alphabet, with variants containing up to three typos."""
    rng, words = random.Random(seed), set()
    for length in [*range(1, 16), 40]:
        original = rng.choices("abé𠀀", k=length)
        for _ in range(12):
            word = list(original)
            for pos in rng.choices(range(length), k=rng.randrange(4)):
                pair = word[pos : pos + 2]
                letter = rng.choice("abc")
                word[pos : pos + 2] = rng.choice(
                    [pair[::-1], pair[1:], [letter, *pair], [letter]]
                )
            words.add("".join(word))
    return sorted(words - {""})


def test_osa_distance_matches_recursive_reference(spark):
    words = [
        "",
        "ca",
        "abc",
        *random.Random(1).sample(generate_words_with_typos(1), 30),
    ]
    pairs = [{"a": a, "b": b} for a in words for b in words]
    distances_df = make_df(spark, "a string, b string", *pairs).select(
        "*", osa_distance(col("a"), col("b"))
    )
    assert all(edits == distance(a, b) for a, b, edits in rows(distances_df))
    assert distance("ca", "abc") == 3 and distance("phnoe", "phone") == 1


def test_generates_deletion_variants(spark):
    [variants] = column(
        spark, "string", ["aab"], sort_array(deletion_variants(col("value"), lit(2)))
    )
    assert variants == ["a", "aa", "aab", "ab", "b"]


@pytest.mark.parametrize("max_edits", [None, 0, 3])
def test_similar_tokens_match_brute_force(spark, max_edits):
    words = generate_words_with_typos(2)
    vocabulary_df = make_df(spark, "token string", *[{"token": word} for word in words])
    similar_df = find_similar_tokens(
        vocabulary_df.toDF("wanted"), vocabulary_df, max_edits
    )

    def get_edit_limit(word: str) -> int:
        return (len(word) > 2) + (len(word) > 5) if max_edits is None else max_edits

    pairs = [(a, b, distance(a, b)) for a in words for b in words]
    assert rows(similar_df) == [
        pair for pair in pairs if pair[2] <= get_edit_limit(pair[0])
    ]
    assert not re.search("Cartesian|NestedLoop|Python", physical_plan(similar_df))


def test_fuzzy_search_results_match_with_and_without_index(spark, tmp_path):
    texts = ["My PHONE battery", "batery battery", "a phone", "an iphone", "on"]
    docs_df = documents(
        spark, *[{"text": text} for text in texts], {"source": "twitter"}
    )
    index = TermIndex(spark, str(tmp_path))
    index.add(docs_df, "all")

    def search(*args, **filters) -> list:
        matches = rows(
            match_fuzzy(docs_df, *args, **filters), "doc_no", "matched", "edits"
        )
        index_matches_df = index.fuzzy_search(*args, **filters)
        assert matches == rows(index_matches_df, "doc_no", "matched", "edits")
        return matches

    assert search("Batery phnoe phnoe") == [(1, 2, 2), (2, 1, 0), (3, 1, 1)]
    assert search("Batery phnoe", "all") == [(1, 2, 2)]
    assert search("an", "any", 1) == [(3, 1, 1), (4, 1, 0), (5, 1, 1)]
    assert search("?!") == search("phone", terms={"source": ["twitter"]}) == []


def test_script_aware_tokenization_is_opt_in(spark):
    texts = ["New電池の", "コーヒー2杯, don't", "한국어 ⺀", None]
    assert column(spark, "string", texts, tokenize("value", by_script=True)) == [
        ["new", "電", "池", "の"],
        ["コ", "ー", "ヒ", "ー2", "杯", "don't"],
        ["한국어"],
        [],
    ]
    assert column(spark, "string", texts[:1], tokenize("value")) == [["new電池の"]]


def test_phrase_search_finds_word_in_chinese_sentence(spark):
    texts = ["这个手机的电池很好，电 池耐用", "电话和水池", "哈哈哈", "新Battery很好"]
    docs_df = documents(spark, *[{"text": text} for text in texts])

    def search(query: str) -> list:
        matches_df = match_phrase(docs_df, query, by_script=True)
        return rows(matches_df, "doc_no", "occurrences", "first_position")

    assert (
        rows(match_text(docs_df, "电池")) == rows(match_phrase(docs_df, "电池")) == []
    )
    assert search("电池") == [(1, 2, 5)] and search("哈哈") == [(3, 2, 0)]
    assert search("BATTERY") == [(4, 1, 1)] and search("池电") == search("。") == []
