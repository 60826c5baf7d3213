"""Helpers for building small test inputs and comparing results."""

import contextlib
import io
import json
import math
import os
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tonewatch import schemas
from tonewatch.sources.tables import INPUT_SCHEMAS, get_table_path

START = datetime(2024, 2, 12, tzinfo=UTC)


def get_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(**offset) -> datetime:
    """Return a timestamp offset from ``START``, which is a Monday at midnight UTC."""
    return START + timedelta(**offset)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with timestamps normalized to UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def make_df(spark: SparkSession, schema: str, *entries: dict, **defaults) -> DataFrame:
    """Create a DataFrame from dicts. Columns with no value and no default are null."""
    struct = DataType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [{**defaults, **e} for e in entries], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def column(spark: SparkSession, dtype: str, values: list, expression) -> list:
    """Evaluate an expression over a ``value`` column and return the results in input order."""
    entries = [{"place": index, "value": value} for index, value in enumerate(values)]
    result_df = make_df(spark, f"place int, value {dtype}", *entries).select(
        "place", expression
    )
    return [value for _, value in rows(result_df)]


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def plan_nodes(df: DataFrame) -> Iterator:
    """Yield the physical plan operators. Their metrics are populated once ``df`` is collected."""
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        yield (node := stack.pop())
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.initialPlan())
        children = node.children()
        stack += map(children.apply, range(children.size()))


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


def record(
    seq: int, message: dict | bytes | None, arrived_at: datetime = START
) -> dict:
    value = json.dumps(message).encode() if isinstance(message, dict) else message
    return {"seq": seq, "arrived_at": arrived_at, "value": value}


def make_log_records(spark: SparkSession, *messages: dict | bytes | None) -> DataFrame:
    """Create a DataFrame with one log record per message, with ``seq`` starting at 1."""
    entries = [record(seq, message) for seq, message in enumerate(messages, start=1)]
    return make_df(spark, schemas.LOG_RECORD, *entries)


def documents(spark: SparkSession, *entries: dict, **defaults) -> DataFrame:
    """Create a DataFrame of stored documents, with ``doc_no`` starting at 1."""
    base_defaults = {
        "text": "",
        "source": "reddit",
        "sentiment": "neutral",
        "confidence": 0.5,
    }
    records = [
        {"doc_no": doc_no, **entry} for doc_no, entry in enumerate(entries, start=1)
    ]
    return make_df(spark, schemas.DOCUMENT, *records, **{**base_defaults, **defaults})


def posts(spark: SparkSession, *entries: dict) -> DataFrame:
    defaults = {
        "subreddit": "movies",
        "title": "A long enough title",
        "listing_rank": 1,
    }
    timestamps = {"created_utc": START.timestamp(), "fetched_at": START}
    return make_df(spark, schemas.POST, *entries, **defaults, **timestamps)


def pages(
    spark: SparkSession, *tweet_lists: list[dict] | None, fetched_at=START
) -> DataFrame:
    """Create a DataFrame with one page per list of tweets, all from the same poll."""
    defaults = {"lang": "en", "is_retweet": False, "text": "climate change is here"}
    entries = [
        {
            "page_no": page_no,
            "data": tweets and [{**defaults, **tweet} for tweet in tweets],
        }
        for page_no, tweets in enumerate(tweet_lists, start=1)
    ]
    return make_df(spark, schemas.TWEET_PAGE, *entries, fetched_at=fetched_at)


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write the tables as Parquet and return the directory path for use as query input."""
    for name, df in tables.items():
        df.write.parquet(get_table_path(str(data_dir), name))
    return str(data_dir)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns and rows as the DuckDB query result.

    Row order is ignored, and doubles are compared to nine significant digits.
    """
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for got, wanted in zip(_sorted_rows(actual, True), _sorted_rows(expected, True)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table, doubles_last: bool = False) -> list[tuple]:
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    sort_order = list(range(table.num_columns))
    if doubles_last:
        sort_order.sort(key=lambda i: pa.types.is_floating(table.schema.types[i]))
    return sorted(
        zip(*columns),
        key=lambda row: [(row[i] is not None, row[i]) for i in sort_order],
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
