"""Match forum posts to tweets that share the same URL, to track stories across platforms."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, sequence
from pyspark.sql.streaming import StreamingQuery

from tonewatch.functions.text import links
from tonewatch.functions.times import (
    DAY,
    from_epoch_seconds,
    to_micros,
    micros_between,
    period_number,
)
from tonewatch.operators.ingest import flatten_tweets
from tonewatch.scoring.verdict import Scorer, score_sentiment
from tonewatch.sources.batch_table import BatchTable
from tonewatch.streaming.expiry import Expiry, filter_unexpired_rows
from tonewatch.streaming.runtime import (
    NO_PREALLOCATION_CONF,
    ROCKSDB_CONF,
    start_stateful_query,
)

LINK_PAIR_SCHEMA = "post_id string, tweet_id bigint, url string, delay_seconds bigint, tweet_sentiment string"

# Spark adds interval days in the session time zone, where DST can shorten a day by this much.
_DST_MARGIN = timedelta(hours=2)


class SharedLinks:
    """Joins each post to tweets that contain its URL and were created up to ``within`` after it.

    This is a stream-stream join without a watermark, so either side may arrive first and be
    arbitrarily late. Repeated polls are deduplicated before the join and do not grow its state.

    The join key is URL, time period and salt, which spreads a hot URL's tweets over ``salts``
    tasks. A post is replicated to a salt only once a tweet with its URL hashes there, so only hot
    URLs are fully replicated. Do not change ``within`` or ``salts`` for an existing checkpoint.

    With an ``expiry``, only rows fetched within that time of their creation are joined, and state
    is evicted once both streams have advanced past any possible match. A post or tweet whose event
    time changes between polls is then treated as a new record. Polls that are further out of order
    than the expiry allows may be dropped, which Spark reports in the query progress. In this mode,
    each post is replicated to every salt up front.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scorer: Scorer,
        within: timedelta = DAY,
        salts: int = 8,
        expiry: Expiry | None = None,
    ):
        self.pairs = BatchTable(spark, f"{path}/pairs", LINK_PAIR_SCHEMA)
        self.scorer = scorer
        self.within = within
        self.salts = salts
        self.expiry = expiry

    def start(
        self,
        posts: DataFrame,
        pages: DataFrame,
        checkpoint: str,
        available_now: bool = False,
    ) -> StreamingQuery:
        tweets = flatten_tweets(pages).filter(
            "created_at IS NOT NULL AND contains(text, '://')"
        )
        salted_posts = self._salted(self._posted(posts), tweets)
        joined = salted_posts.join(self._tweeted(tweets), ["url", "period", "salt"])
        if self.expiry:
            # Spark needs a time range condition in this form to know when to evict join state.
            upper_bound = col("posted_at") + lit(self.within + _DST_MARGIN)
            joined = joined.filter(
                col("created_at").between(col("posted_at"), upper_bound)
            )
        pairs = (
            joined.withColumn("delay", micros_between("posted_at", "created_at"))
            .filter(col("delay").between(0, to_micros(self.within)))
            .selectExpr(
                "post_id",
                "tweet_id",
                "url",
                "delay div 1000000 AS delay_seconds",
                "sentiment AS tweet_sentiment",
            )
        )
        pairs = pairs if self.expiry else pairs.dropDuplicates()
        write_batch = self.pairs.append
        settings = ROCKSDB_CONF | NO_PREALLOCATION_CONF
        return start_stateful_query(
            pairs, write_batch, checkpoint, available_now, "append", settings
        )

    def read(self) -> DataFrame:
        return self.pairs.read()

    def _posted(self, posts: DataFrame) -> DataFrame:
        posted_at = from_epoch_seconds(col("created_utc")).alias("posted_at")
        polls = posts.select("url", col("id").alias("post_id"), posted_at, "fetched_at")
        post_links = polls.filter(
            "url IS NOT NULL AND post_id IS NOT NULL AND posted_at IS NOT NULL"
        )
        period = period_number("posted_at", self.within)
        return self._first_polls(post_links, "posted_at").withColumn("period", period)

    def _salted(self, post_links: DataFrame, tweets: DataFrame) -> DataFrame:
        """Replicate each post across salts to match tweets from its own period and the next."""
        if self.expiry:
            return post_links.withColumn(
                "salt", explode(sequence(lit(0), lit(self.salts - 1)))
            )
        tweet_join_keys = tweets.select(
            explode(links("text")).alias("url"),
            period_number("created_at", self.within).alias("period"),
            self._salt("id").alias("salt"),
        ).dropDuplicates()
        periods = explode(array("period", col("period") + 1))
        return post_links.withColumn("period", periods).join(
            tweet_join_keys, ["url", "period"]
        )

    def _tweeted(self, tweets: DataFrame) -> DataFrame:
        """Build the tweet side of the join.

        With an expiry, posts keep a single period, so tweets are also copied to the previous one.
        """
        period = period_number("created_at", self.within)
        tweet_links = (
            score_sentiment(tweets, self.scorer)
            .withColumn("url", explode(links("text")))
            .select(
                "url",
                col("id").alias("tweet_id"),
                "created_at",
                "sentiment",
                "fetched_at",
            )
        )
        return (
            self._first_polls(tweet_links, "created_at")
            .withColumn(
                "period", explode(array(period - 1, period)) if self.expiry else period
            )
            .withColumn("salt", self._salt("tweet_id"))
        )

    def _salt(self, tweet_id_col: str) -> Column:
        return pmod(F.hash(tweet_id_col), lit(self.salts))

    def _first_polls(self, polls: DataFrame, event_time_col: str) -> DataFrame:
        unexpired = (
            filter_unexpired_rows(polls, event_time_col, self.expiry)
            if self.expiry
            else polls
        )
        return unexpired.drop("fetched_at").dropDuplicates()
