"""Parse the JSON Lines files landed by the pollers into typed rows.

Parsing never fails: an invalid line gets a rejection ``reason`` and does not affect other lines.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    exists,
    expr,
    monotonically_increasing_id,
    struct,
    transform,
    when,
)

from tonewatch.functions import json_values as js
from tonewatch.functions.text import is_blank
from tonewatch.functions.times import parse_timestamp
from tonewatch.operators.relational import with_computed
from tonewatch.sources import files

LINE_COLUMNS = ("line_no", "file_name", "line")


def _as_timestamp(value: Column) -> Column:
    return parse_timestamp(js.as_string(value))


# The parser for each field. A value of the wrong JSON type is parsed as null.
_POST_FIELD_PARSERS = {
    "id": js.as_string,
    "subreddit": js.as_string,
    "title": js.as_string,
    "selftext": js.as_string,
    "created_utc": js.as_number,
    "author": js.as_string,
    "score": js.as_integer,
    "num_comments": js.as_integer,
    "url": js.as_string,
    "listing_rank": partial(js.as_integer, width="int"),
    "fetched_at": _as_timestamp,
}
_REQUIRED_POST_FIELDS = ("id", "subreddit", "title", "created_utc", "fetched_at")

_TWEET_FIELD_PARSERS = {
    "id": js.as_integer,
    "text": js.as_string,
    "created_at": _as_timestamp,
    "author_id": js.as_integer,
    "public_metrics": js.as_counters,
    "lang": js.as_string,
    "is_retweet": js.as_boolean,
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines under a directory. Line numbers increase within a file but have gaps."""
    return add_line_numbers(
        _with_file_name(spark.read.text(folder, recursiveFileLookup=True))
    )


def stream_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines from files as they land. Call ``add_line_numbers`` on each micro-batch."""
    return _with_file_name(
        files.stream_files(spark, folder, "value string", "text", **options)
    )


def add_line_numbers(lines: DataFrame) -> DataFrame:
    return lines.select(
        monotonically_increasing_id().alias("line_no"), "file_name", "line"
    )


def parse_post_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into post columns. Invalid lines get nulls and a ``reason``."""
    parsed_df = _parse_json_lines(lines, _build_variant_schema(_POST_FIELD_PARSERS))
    raw_fields = {key: col(f"raw.{key}") for key in _POST_FIELD_PARSERS}
    post_struct = struct(
        *[
            parser(raw_fields[key]).alias(key)
            for key, parser in _POST_FIELD_PARSERS.items()
        ]
    )
    typed_df = with_computed(parsed_df, post=post_struct)

    reason = when(col("raw").isNull(), "not one complete JSON object")
    for key in _POST_FIELD_PARSERS:
        is_null = col(f"post.{key}").isNull()
        if key in _REQUIRED_POST_FIELDS:
            reason = reason.when(is_null, f"{key} is missing or invalid")
        else:
            reason = reason.when(
                is_null & ~js.is_missing(raw_fields[key]), f"{key} has the wrong type"
            )
    return (
        typed_df.withColumn("reason", reason)
        .withColumn("post", when(col("reason").isNull(), col("post")))
        .select(*LINE_COLUMNS, "reason", "post.*")
    )


def parse_tweet_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into a response's ``fetched_at`` and ``data``, or a ``reason``.

    A response is accepted or rejected as a whole. In a valid one, mistyped fields become null.
    """
    parsed_df = _parse_json_lines(
        lines,
        f"struct<fetched_at variant, data array<{_build_variant_schema(_TWEET_FIELD_PARSERS)}>>",
    )
    tweets = transform(
        "raw.data",
        lambda tweet: struct(
            *[
                parser(tweet[key]).alias(key)
                for key, parser in _TWEET_FIELD_PARSERS.items()
            ]
        ),
    )
    typed_df = with_computed(
        parsed_df, fetched_at=_as_timestamp(col("raw.fetched_at")), data=tweets
    )
    reason = (
        when(
            col("raw").isNull(), "not one complete JSON object whose data lists objects"
        )
        .when(col("fetched_at").isNull(), "fetched_at is missing or invalid")
        .when(
            exists("data", lambda tweet: tweet["id"].isNull()),
            "a tweet has no integer id",
        )
    )
    is_valid = col("reason").isNull()
    return typed_df.withColumn("reason", reason).select(
        *LINE_COLUMNS,
        "reason",
        when(is_valid, col("fetched_at")).alias("fetched_at"),
        when(is_valid, col("data")).alias("data"),
    )


def quarantine_bad_input(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid typed rows and invalid raw lines with a rejection reason."""
    valid_df = parsed_df.filter(col("reason").isNull()).drop(
        "reason", "file_name", "line"
    )
    return valid_df, parsed_df.filter(col("reason").isNotNull()).select(
        *LINE_COLUMNS, "reason"
    )


def build_quarantine_report(parsed_df: DataFrame) -> DataFrame:
    """Count the non-blank ``lines`` and ``quarantined`` lines of each file with invalid lines."""
    counts_df = parsed_df.groupBy("file_name").agg(
        count("*").alias("lines"), count("reason").alias("quarantined")
    )
    return counts_df.filter("quarantined > 0").withColumn(
        "share", expr("quarantined / lines")
    )


def _with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", col("value").alias("line"))


def _build_variant_schema(keys) -> str:
    return f"struct<{', '.join(f'{key} variant' for key in keys)}>"


def _parse_json_lines(lines: DataFrame, schema: str) -> DataFrame:
    return with_computed(
        lines.filter(~is_blank("line")), raw=js.parse_object(col("line"), schema)
    )
