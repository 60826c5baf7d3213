"""Load landed JSON lines into typed tables and quarantine invalid lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode, when

from tonewatch import schemas
from tonewatch.sources import landed
from tonewatch.sources.batch_table import BatchTable
from tonewatch.workspace import cached

LOADED_POST_SCHEMA = f"line_no bigint, {schemas.POST}"
LOADED_TWEET_SCHEMA = (
    f"line_no bigint, position int, fetched_at timestamp, {schemas.TWEET}"
)
QUARANTINE_SCHEMA = "line_no bigint, file_name string, line string, reason string"


@dataclass(frozen=True)
class LandedTables:
    loaded: BatchTable
    quarantine: BatchTable


def load_posts(lines: DataFrame, path: str, load: str) -> LandedTables:
    """Append valid posts to ``<path>/loaded`` and invalid lines to ``<path>/quarantine``.

    ``lines`` is a table of raw lines or the output of ``landed.read_lines`` for a folder.
    """
    return _load(
        landed.parse_post_lines(lines),
        lambda posts: posts,
        LOADED_POST_SCHEMA,
        path,
        load,
    )


def load_tweets(lines: DataFrame, path: str, load: str) -> LandedTables:
    """Like ``load_posts``, but explode each valid search response into one row per tweet."""
    return _load(
        landed.parse_tweet_lines(lines),
        _explode_tweets,
        LOADED_TWEET_SCHEMA,
        path,
        load,
    )


def _explode_tweets(responses: DataFrame) -> DataFrame:
    exploded = responses.select("*", posexplode("data").alias("position", "tweet"))
    return exploded.select("line_no", "position", "fetched_at", "tweet.*")


def _load(
    parsed: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
    schema: str,
    path: str,
    load: str,
) -> LandedTables:
    spark = parsed.sparkSession
    tables = LandedTables(
        BatchTable(spark, f"{path}/loaded", schema),
        BatchTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA),
    )
    with cached(
        parsed.withColumn("line", when(isnotnull("reason"), col("line")))
    ) as lines:
        valid_lines, invalid_lines = landed.quarantine_bad_input(lines)
        tables.loaded.append(to_rows(valid_lines), load)
        tables.quarantine.append(invalid_lines, load)
    return tables
