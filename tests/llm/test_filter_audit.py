"""Tests that the filter audit matches applying the filters sequentially in every order."""

import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql.functions import col, length, lit, when

from tests.llm.corpus import (
    assert_query_matches_sql,
    docs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_data_dir, make_df, physical_plan, rows
from tonewatch.llm import filter_audit, queries
from tonewatch.llm.filter_audit import (
    audit_filters,
    compute_failure_masks,
    count_by_failure_set,
)


def labels(spark, *entries: tuple):
    records = [dict(zip(("doc_id", "quality", "toxic"), entry)) for entry in entries]
    return make_df(spark, "doc_id long, quality int, toxic int", *records)


def brute_force_audit(records: list[dict], label_rows: list[tuple]) -> list[tuple]:
    def get_failed_filters(doc: dict) -> set[str]:
        text = doc["text"] or ""
        words = text.encode().split()
        same_text_ids = [
            other["doc_id"] for other in records if (other["text"] or "") == text
        ]
        checks = {
            "A": len(words) < 200,
            "B": 2 * len(set(words)) < len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": set(text) & set("#$%&*|"),
            "E": any(
                None not in (other_id, doc["doc_id"]) and other_id < doc["doc_id"]
                for other_id in same_text_ids
            ),
        }
        return {filter_id for filter_id, failed in checks.items() if failed}

    quality_ids, toxic_ids = (
        {row[0] for row in label_rows if row[i] == 1 and row[0] is not None}
        for i in (1, 2)
    )
    evaluated_docs = [
        (doc["lang"] or "", doc["doc_id"], get_failed_filters(doc)) for doc in records
    ]
    steps, shapley = [], Counter()
    for lang in {doc[0] for doc in evaluated_docs}:
        lang_docs = [doc[1:] for doc in evaluated_docs if doc[0] == lang]
        for order in map("".join, permutations("ABCDE")):
            remaining_docs = lang_docs
            for step, filter_id in enumerate(order, start=1):
                removed_ids = [
                    doc_id
                    for doc_id, failures in remaining_docs
                    if filter_id in failures
                ]
                remaining_docs = [
                    doc for doc in remaining_docs if filter_id not in doc[1]
                ]
                redundant_count = sum(
                    filter_id in failures for _, failures in lang_docs
                ) - len(removed_ids)
                unique_count = sum(failures == {filter_id} for _, failures in lang_docs)
                removed_by_label = [
                    sum(doc_id in labeled_ids for doc_id in removed_ids)
                    for labeled_ids in (quality_ids, toxic_ids)
                ]
                steps.append(
                    (
                        lang,
                        order,
                        step,
                        len(remaining_docs),
                        len(removed_ids),
                        redundant_count,
                        unique_count,
                        *removed_by_label,
                    )
                )
                shapley[lang, filter_id] += len(removed_ids)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps)


def test_filter_interactions_matches_reference_sql(spark):
    assert_query_matches_sql(spark, queries.filter_interactions, get_data_dir("sf0.01"))


def test_audit_matches_brute_force_on_boundary_and_edge_cases(spark):
    rng = random.Random(2)
    unique_words = [f"w{n}" for n in range(200)]
    texts = [
        *(
            None,
            "",
            " \t",
            generate_text(1, 70_000) + " #",
            generate_text(2, 300),
            generate_text(2, 300).upper(),
        ),
        *(
            " ".join(unique_words),
            " ".join(unique_words[1:]),
            " ".join(unique_words),
            "\v".join(unique_words),
        ),
        *(" ".join(unique_words[:100] * 2), " ".join(unique_words[:100] * 2 + ["w0"])),
        *("ABC" + "😀" * 97, "ABC" + "😀" * 96, "É" * 9, "a|b"),
    ]
    records = [
        {
            "doc_id": doc_id,
            "text": rng.choice(texts),
            "lang": rng.choice(["aa", "bb", "", None]),
        }
        for doc_id in [None, None, *rng.choices(range(-5, 50), k=45)]
    ]
    records += [
        {"doc_id": 99 + n, "text": text, "lang": "aa"} for n, text in enumerate(texts)
    ]
    records += records[:9]
    label_rows = [
        (rng.randrange(60), rng.choice([0, 1, None]), rng.choice([0, 1]))
        for _ in range(70)
    ]
    label_rows.append((None, 1, 1))
    audit_df = audit_filters(
        with_conflicting_columns(
            docs(spark, *records), "part", "hash", "words", "failed", "toxic"
        ),
        with_conflicting_columns(labels(spark, *label_rows), "text", "good"),
    )
    assert rows(audit_df) == brute_force_audit(records, label_rows)


def test_computes_failure_mask_per_document(spark):
    clean_text = " ".join(f"w{n}" for n in range(200))
    masks_df = compute_failure_masks(
        docs(spark, clean_text, clean_text, f"{clean_text} #", "LOUD", None)
    )
    expected = [(1, 0b00000), (2, 0b10000), (3, 0b01000), (4, 0b00101), (5, 0b00001)]
    assert rows(masks_df, "doc_id", "failed") == expected


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    docs_df = docs(spark, "ab", "cd", "ab", "ef", "cd", "long")
    counts_df = count_by_failure_set(
        docs_df, labels(spark, (5, 1, 0)), filters={}, digest=length
    )
    assert rows(counts_df) == [("", 0, 4, 0, 0), ("", 1, 2, 1, 0)]


def test_salts_skewed_duplicates_and_flags_all_but_first(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPY_BYTES_PER_SALT", 5000)
    text_col = when(col("id") % 3 == 1, "the same").otherwise(col("id").cast("string"))
    docs_df = spark.range(9000).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    counts_df = count_by_failure_set(
        docs_df.withColumn("lang", lit("aa")), labels(spark), filters={}
    )
    assert rows(counts_df, "failed", "docs") == [(0, 6001), (1, 2999)]
    assert "LeftSemi" in physical_plan(counts_df)


def test_supports_custom_filters_and_grouping_column(spark):
    docs_df = docs(
        spark, *[{"text": text, "source": "web"} for text in ("x", "x", "y")]
    )
    filters = {"X": lambda text, words: when(text == "x", True)}
    audit_df = audit_filters(docs_df, labels(spark), filters, part="source")
    assert rows(
        audit_df, "part", "filter_order", "step", "kept", "removed", "shapley"
    ) == [
        ("web", "EX", 1, 2, 1, 1),
        ("web", "EX", 2, 1, 1, 3),
        ("web", "XE", 1, 1, 2, 3),
        ("web", "XE", 2, 1, 0, 1),
    ]
    with pytest.raises(ValueError, match="letter"):
        audit_filters(docs_df, labels(spark), {"E": filters["X"]})


def test_empty_input_returns_no_rows(spark):
    assert rows(audit_filters(docs(spark), labels(spark, (1, 1, 1)))) == []
