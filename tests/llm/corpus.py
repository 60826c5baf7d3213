"""Synthetic data and helpers for testing the corpus operators."""

import random
from collections.abc import Callable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df, rows
from tonewatch.plans.plain_sql import load_plan_sql
from tonewatch.sources.tables import get_table_path

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma".split(),
    "bb": "sch ung ver ber ein keit ach zu ü ä".split(),
    "cc": "ción que ez ll ado os as ñ ue ía".split(),
}


def words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5))) for _ in range(count)
    ]


def generate_text(seed: int, word_count: int, lang: str = "aa") -> str:
    """Generate a single line of six-word sentences."""
    tokens = words(random.Random(seed), word_count, lang)
    return " ".join(f"{word}." if i % 6 == 5 else word for i, word in enumerate(tokens))


def docs(spark: SparkSession, *entries: dict | str | None) -> DataFrame:
    """Build a documents DataFrame. ``doc_id`` defaults to the 1-based row number."""
    records = [
        entry if isinstance(entry, dict) else {"text": entry} for entry in entries
    ]
    records_with_ids = [
        {"doc_id": i, **record} for i, record in enumerate(records, start=1)
    ]
    return make_df(spark, DOCUMENT_SCHEMA, *records_with_ids)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add columns that collide with the operators' internal names, plus one that needs quoting."""
    default_cols = (
        "key",
        "row",
        "rank",
        "count",
        "label_",
        "spans",
        "size",
        "node",
        "a.b",
    )
    return df.select(
        "*", *[lit("mine").alias(name) for name in (*default_cols, *extra_cols)]
    )


def components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if component_ids[a] != component_ids[b]:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
                changed = True
    return component_ids


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    """Assert that the query returns the same schema and rows as its reference SQL in DuckDB."""
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        expected_table = connection.sql(load_plan_sql(query)).to_arrow_table()
    actual_df = query(spark, data_dir)
    expected_df = spark.createDataFrame(expected_table)
    assert expected_table.num_rows and actual_df.dtypes == expected_df.dtypes
    assert rows(actual_df) == rows(expected_df)
