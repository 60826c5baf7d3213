"""Tweet reports. Tweets are deduplicated, keeping the metrics from their latest poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    lit,
    nullif,
    try_divide,
)

from tonewatch.functions.fields import default_metrics, label_counts, like_count
from tonewatch.functions.text import hashtags
from tonewatch.functions.times import utc_day
from tonewatch.operators.ingest import filter_original_tweets, latest_tweets
from tonewatch.operators.relational import with_computed
from tonewatch.operators.search import match_topics
from tonewatch.scoring.verdict import Scorer, score_sentiment
from tonewatch.workspace import materialize


def metric_totals(pages: DataFrame) -> DataFrame:
    """Aggregate every metric present by day. Tweets with none are grouped under a null metric."""
    metrics = explode_outer(default_metrics("public_metrics")).alias("metric", "value")
    return (
        latest_tweets(pages)
        .select(utc_day("created_at").alias("day"), metrics)
        .groupBy("day", "metric")
        .agg(
            count("*").alias("tweets"),
            F.sum("value").alias("total"),
            F.max("value").alias("highest"),
        )
    )


def hashtag_sentiment(pages: DataFrame, scorer: Scorer) -> DataFrame:
    """Count original tweets, distinct authors, sentiment labels and likes per hashtag."""
    originals = filter_original_tweets(latest_tweets(pages))
    tagged = with_computed(originals, tags=hashtags("text")).filter("size(tags) > 0")
    return (
        score_sentiment(tagged, scorer)
        .withColumn("hashtag", explode("tags"))
        .groupBy("hashtag")
        .agg(
            count("*").alias("tweets"),
            count_distinct(nullif("author_id", lit(0))).alias("authors"),
            *label_counts("positive", "negative"),
            F.sum(_likes()).alias("likes"),
        )
    )


def topic_sentiment(pages: DataFrame, topics: DataFrame, scorer: Scorer) -> DataFrame:
    """Compute each topic's original tweet count, sentiment and share of topic-matched tweets."""
    scored = score_sentiment(filter_original_tweets(latest_tweets(pages)), scorer)
    tweets = scored.select("id", "text", "sentiment", _likes().alias("likes"))
    matches = materialize(match_topics(tweets, topics).drop("text"), "matches")
    counts = matches.groupBy("query").agg(
        count("*").alias("tweets"),
        *label_counts("positive", "negative"),
        F.sum("likes").alias("likes"),
    )
    matched_tweet_count = matches.agg(count_distinct("id")).scalar()
    topic_counts = topics.select("query").join(counts, "query", "left").fillna(0)
    return topic_counts.withColumns(
        {
            "net": try_divide(col("positive") - col("negative"), "tweets"),
            "share_of_voice": try_divide("tweets", matched_tweet_count),
        }
    )


def _likes() -> Column:
    return coalesce(like_count("public_metrics"), lit(0))
