"""Maintain the current state of each forum post from polls that may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.fields import compose_text
from tonewatch.functions.times import utc_day
from tonewatch.scoring.verdict import Scorer, score_sentiment
from tonewatch.sources.keyed_table import KeyedTable
from tonewatch.streaming.expiry import Expiry, with_expiring_day
from tonewatch.streaming.runtime import start_stateful_query

POST_STATE_SCHEMA = (
    "id string, subreddit string, author string, score bigint, num_comments bigint, "
    "first_seen timestamp, last_seen timestamp, best_rank int, sentiment string, confidence double"
)

_LATEST_POLL_COLUMNS = (
    "subreddit",
    "author",
    "score",
    "num_comments",
    "sentiment",
    "confidence",
)


class CurrentPosts:
    """Tracks each post's latest counts and sentiment, first and last seen times, and best rank.

    The state is a streaming min/max aggregation, so arrival order and duplicates do not affect it.
    Polls are scored before the aggregation, so text is never shuffled or kept in state.

    With an ``expiry``, the state and the table hold one row per post and ``poll_day``, which
    ``read`` merges into one row per post. Each day is evicted from state that long after it ends,
    but a post that reappears months later keeps its history. Late polls for an evicted day are
    dropped, which Spark reports in the query progress.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scorer: Scorer,
        expiry: Expiry | None = None,
    ):
        if expiry:
            self.table = KeyedTable(
                spark, path, f"{POST_STATE_SCHEMA}, poll_day date", ["id", "poll_day"]
            )
        else:
            self.table = KeyedTable(spark, path, POST_STATE_SCHEMA, ["id"])
        self.scorer = scorer
        self.expiry = expiry

    def start(
        self, polls: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        snapshots = score_sentiment(
            polls.withColumn("text", compose_text()), self.scorer
        ).selectExpr(
            "id",
            *_LATEST_POLL_COLUMNS,
            "fetched_at AS first_seen",
            "fetched_at AS last_seen",
            "listing_rank AS best_rank",
        )
        if self.expiry:
            daily = _merge_post_states(
                with_expiring_day(snapshots, "last_seen", self.expiry), "id", "day"
            )
            posts = daily.withColumn("poll_day", utc_day("day.start")).drop("day")
        else:
            posts = _merge_post_states(snapshots, "id")
        return start_stateful_query(
            posts, self.table.upsert, checkpoint, available_now, "update"
        )

    def read(self) -> DataFrame:
        stored = self.table.read().drop("poll_day")
        return (
            _merge_post_states(stored, "id").select(stored.columns)
            if self.expiry
            else stored
        )


def _merge_post_states(states: DataFrame, *keys: str) -> DataFrame:
    """Aggregate post states to one row per key. Safe to reapply to already merged states."""
    return (
        states.groupBy(*keys)
        .agg(
            max_by(struct(*_LATEST_POLL_COLUMNS), "last_seen").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.min("best_rank").alias("best_rank"),
        )
        .select(*keys, "latest.*", "first_seen", "last_seen", "best_rank")
    )
