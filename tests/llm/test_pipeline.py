"""Tests for the queries on the test datasets and the pipeline stages on synthetic cases."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, lit

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, docs, generate_text, with_conflicting_columns
from tests.support import get_data_dir, plan_nodes, rows, session_settings, write_tables
from tonewatch.llm import queries
from tonewatch.llm.columns import key_documents
from tonewatch.plans.plain_sql import load_plan_sql
from tonewatch.sources.tables import get_table_path
from tonewatch.workspace import materialize


@pytest.mark.parametrize(
    "query, table, rule",
    [
        (
            queries.embedding_near_duplicates,
            "embeddings",
            "kept = (vec_id = component_id)",
        ),
        (
            queries.repeated_passages,
            "documents",
            "(removed_chars > 0) = (size(removed_spans) > 0)",
        ),
        (queries.source_mix, "documents", "taken BETWEEN 0 AND 2 * size"),
        (queries.sentence_piece_ids, "documents", "round_trip AND n_tokens > 0"),
        (queries.simhash_groups, "documents", "fingerprint RLIKE '^[0-9a-f]{16}$'"),
        (queries.page_texts, "pages", "n_chars > 0 AND text NOT RLIKE '<p>|©|track'"),
        (
            queries.url_verdicts,
            "pages",
            "verdict IN ('allow', 'block') AND risk BETWEEN 0 AND 1",
        ),
    ],
)
def test_query_returns_one_valid_row_per_input_row(spark, query, table, rule):
    data_dir = get_data_dir("sf0.001")
    assert (
        query(spark, data_dir).filter(rule).count()
        == queries.read(spark, data_dir, table).count()
    )


def test_identifies_language_of_held_out_documents(spark):
    data_dir = get_data_dir("sf0.01")
    predictions_df = queries.document_languages(spark, data_dir).join(
        queries.read(spark, data_dir, "documents"), "doc_id"
    )
    match_counts = Counter(
        rows(predictions_df.filter("held_out").selectExpr("lang = lang_pred"))
    )
    assert match_counts[True,] > 0.98 * match_counts.total()


def test_detects_held_out_toxic_documents(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(rows(scored_df.filter("held_out"), "toxic", "predicted"))
    assert confusion_matrix[1, 1] > 10 * (
        confusion_matrix[1, 0] + confusion_matrix[0, 1]
    )


def test_nearest_sign_codes_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(get_table_path(data_dir, "embeddings")).create_view(
            "embeddings"
        )
        expected = connection.sql(load_plan_sql(queries.nearest_sign_codes)).fetchall()
    assert rows(queries.nearest_sign_codes(spark, data_dir)) == sorted(expected)


def test_each_stage_transforms_previous_stage_output(spark):
    passage = generate_text(999, 60)
    long_text = generate_text(998, 20_000)
    clean_docs = [
        {"text": generate_text(n, 50, lang), "lang": lang, "source": lang}
        for lang in SYLLABLES
        for n in range(10)
    ]
    edge_cases = [
        {"doc_id": 31, "text": None, "lang": "aa"},
        {"doc_id": 32, "text": "404"},
        {"doc_id": 33, "text": long_text},
        {"doc_id": 34, "text": f"{long_text} kano"},
        {"doc_id": 35, "text": f"{generate_text(35, 200)}\n{passage}"},
        {"doc_id": 36, "text": f"{passage}\n{generate_text(36, 200)}"},
        {"doc_id": 1, **clean_docs[0]},
        {"doc_id": None, "text": generate_text(37, 50)},
    ]
    docs_df = with_conflicting_columns(
        docs(spark, *clean_docs, *edge_cases), "score", "ids", "removed_spans"
    )
    outputs = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], "unused"), name))
    _, identified_df, near_deduped_df, passage_deduped_df, mixed_df, encoded_df = (
        outputs
    )

    def get_doc_ids(df):
        return [doc_id for (doc_id,) in rows(df, "doc_id")]

    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    assert get_doc_ids(identified_df) == [None, 1, *range(1, 31), 33, 34, 35, 36]
    assert (
        get_doc_ids(near_deduped_df)
        == get_doc_ids(passage_deduped_df)
        == [None, *range(1, 31), 33, 35, 36]
    )
    text_by_id = dict(
        rows(passage_deduped_df.filter("n_chars = length(text)"), "doc_id", "text")
    )
    assert text_by_id == dict(rows(near_deduped_df, "doc_id", "text")) | {
        36: generate_text(36, 200)
    }
    assert Counter(get_doc_ids(mixed_df))[1] == 2 and get_doc_ids(
        encoded_df.filter("round_trip")
    ) == get_doc_ids(mixed_df)
    stored_order = [row.doc_id for row in mixed_df.select("doc_id").collect()]
    assert [
        doc_id for _, doc_id in rows(encoded_df, "position", "doc_id")
    ] == stored_order
    total_words = sum(len(text.split()) for text in text_by_id.values())
    assert sum(
        len(text.split()) for (text,) in rows(mixed_df, "text")
    ) == pytest.approx(1.5 * total_words, abs=2)


def test_retains_documents_without_id_or_lang_despite_hash_collisions(spark):
    texts_df = spark.range(400_000).selectExpr(
        "concat('text ', md5(string(id))) AS text"
    )
    collisions_df = texts_df.groupBy(F.hash("text")).agg(
        collect_list("text").alias("texts")
    )
    key_hash_groups = key_documents(texts_df.withColumn("doc_id", lit(None))).groupBy(
        F.hash("key")
    )
    collisions_df = collisions_df.union(
        key_hash_groups.agg(collect_list("row.text"))
    ).filter("size(texts) > 1")
    colliding_texts = sorted(
        {text for (group,) in rows(collisions_df, "texts") for text in group}
    )
    docs_df = docs(spark, *[{"doc_id": None, "text": text} for text in colliding_texts])
    with pytest.warns(UserWarning, match="No language"):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs_df = materialize(stage(spark, docs_df, "unused"), name)
            assert (
                sorted({text for (text,) in rows(docs_df, "text")})
                == colliding_texts
                != []
            )


@pytest.mark.parametrize(
    "stage, kept, text_shuffles",
    [
        (corpus_pipeline.drop_near_duplicates, [1, 3], 1),
        (corpus_pipeline.cut_repeated_passages, [1, 2, 3], 0),
        (corpus_pipeline.mix_sources, [3, 3], 1),
        (corpus_pipeline.encode_pieces, [1, 2, 3], 0),
    ],
)
def test_downstream_stage_handles_null_and_empty_texts(
    spark, stage, kept, text_shuffles
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = stage(
            spark, materialize(docs(spark, None, "", "two words")), "unused"
        )
        exchanges = [
            node for node in plan_nodes(result_df) if node.nodeName() == "Exchange"
        ]
        assert (
            sum("text:" in node.schema().catalogString() for node in exchanges)
            == text_shuffles
        )
        assert [doc_id for (doc_id,) in rows(result_df, "doc_id")] == kept


@pytest.mark.filterwarnings("ignore:No language")
def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_tables(tmp_path, documents=docs(spark))))
        == []
    )
