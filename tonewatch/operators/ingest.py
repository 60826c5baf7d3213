"""Ingest rules that transform polled forum listings and tweet searches into messages.

A poll is the set of rows sharing a ``fetched_at``. Limits apply per poll, before the length
filter, so a dropped text is not replaced by the next one. No expression here raises on bad
input, so a value in one community or topic cannot fail the job for the others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    inline_outer,
    length,
    lit,
    posexplode,
    struct,
)

from tonewatch.functions import fields
from tonewatch.functions.text import strip_text, truncate_text
from tonewatch.functions.times import from_epoch_seconds, iso_timestamp
from tonewatch.operators.relational import latest_per_key, top_per_group, union_all
from tonewatch.operators.search import match_topics

# Default communities and topics to monitor, and limits on what each poll publishes.
COMMUNITIES = ("technology", "worldnews", "AskReddit", "movies", "gaming")
TOPICS = (
    "artificial intelligence",
    "climate change",
    "cryptocurrency",
    "technology news",
    "movie reviews",
)
TWEET_LANGUAGE = "en"
PER_POLL_LIMIT = 10
MIN_TEXT_CHARS = 10
POST_TEXT_CHARS = 1000

FORUM_SOURCE = "reddit"
TWEET_SOURCE = "twitter"


def has_min_length(text: Column | str, min_chars: int = MIN_TEXT_CHARS) -> Column:
    """Check that the text has at least ``min_chars`` characters after trimming whitespace."""
    return length(strip_text(text)) >= min_chars


def filter_min_length(df: DataFrame, min_chars: int = MIN_TEXT_CHARS) -> DataFrame:
    """Keep rows whose trimmed ``text`` meets the minimum length. The text is left unchanged."""
    return df.filter(has_min_length("text", min_chars))


def filter_communities(
    posts: DataFrame, communities: Sequence[str] = COMMUNITIES
) -> DataFrame:
    return posts.filter(col("subreddit").isin(*communities))


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Keep one row per poll and post, since a listing may be landed more than once."""
    return posts.dropDuplicates(["fetched_at", "id"])


def top_posts_per_community(posts: DataFrame, k: int = PER_POLL_LIMIT) -> DataFrame:
    """Return the top ``k`` distinct posts of each listing, with their ``rank``."""
    order = [asc_nulls_last("listing_rank"), "id"]
    return top_per_group(
        deduplicate_posts(posts), ["fetched_at", "subreddit"], order, k
    )


def latest_posts(posts: DataFrame) -> DataFrame:
    """Return the latest snapshot of each post, with its full ``text``."""
    return latest_per_key(
        posts.withColumn("text", fields.compose_text()), ["id"], ["fetched_at"]
    )


def normalize_posts(posts: DataFrame, max_chars: int = POST_TEXT_CHARS) -> DataFrame:
    """Map posts to the message schema, retaining the poll time."""
    return posts.select(
        "fetched_at",
        *_post_base_columns(max_chars),
        "subreddit",
        iso_timestamp(from_epoch_seconds(col("created_utc"))).alias("timestamp"),
        _post_author(),
        "score",
        "num_comments",
        "url",
    )


def forum_messages(
    posts: DataFrame,
    communities: Sequence[str] = COMMUNITIES,
    limit: int = PER_POLL_LIMIT,
) -> DataFrame:
    """Build the messages that the forum ingest publishes for the given polls."""
    top_posts = top_posts_per_community(filter_communities(posts, communities), limit)
    return normalize_posts(top_posts.filter(has_min_length(fields.compose_text())))


def flatten_tweets(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per tweet with a non-null id, with its page and ``position``."""
    exploded = pages.select("*", posexplode("data").alias("position", "tweet"))
    return exploded.select("page_no", "fetched_at", "position", "tweet.*").filter(
        "id IS NOT NULL"
    )


def deduplicate_tweets(tweets: DataFrame) -> DataFrame:
    """Keep the last occurrence of each tweet within each poll."""
    return latest_per_key(tweets, ["fetched_at", "id"], ["page_no", "position"])


def latest_tweets(pages: DataFrame) -> DataFrame:
    """Return the latest record for each tweet across all polls."""
    return latest_per_key(
        flatten_tweets(pages), ["id"], ["fetched_at", "page_no", "position"]
    )


def is_original(lang: str = TWEET_LANGUAGE) -> Column:
    return (col("lang") == lang) & ~col("is_retweet")


def filter_original_tweets(tweets: DataFrame, lang: str = TWEET_LANGUAGE) -> DataFrame:
    """Keep tweets in ``lang`` that are not retweets. Rows with null ``is_retweet`` are dropped."""
    return tweets.filter(is_original(lang))


def recent_tweets_per_topic(matches: DataFrame, k: int = PER_POLL_LIMIT) -> DataFrame:
    """Return the ``k`` most recent tweets per poll and topic, with their ``rank``."""
    order = [desc_nulls_last("created_at"), desc("id")]
    return top_per_group(matches, ["fetched_at", "query"], order, k)


def normalize_tweets(matches: DataFrame) -> DataFrame:
    """Map tweets to the message schema, retaining the poll time (also the fallback timestamp)."""
    event_time = coalesce(
        iso_timestamp("created_at", offset=True), iso_timestamp("fetched_at")
    )
    return matches.select(
        "fetched_at",
        *_tweet_base_columns(),
        "query",
        event_time.alias("timestamp"),
        _tweet_author(),
        fields.default_metrics("public_metrics").alias("metrics"),
    )


def topic_matches(pages: DataFrame, topics: DataFrame) -> DataFrame:
    """Return one row per poll, original tweet and matching topic."""
    return match_topics(
        filter_original_tweets(deduplicate_tweets(flatten_tweets(pages))), topics
    )


def tweet_messages(
    pages: DataFrame, topics: DataFrame, limit: int = PER_POLL_LIMIT
) -> DataFrame:
    """Build the messages that the tweet ingest publishes for the given polls."""
    recent_tweets = recent_tweets_per_topic(topic_matches(pages, topics), limit)
    return normalize_tweets(filter_min_length(recent_tweets))


def create_topic_table(
    spark: SparkSession, queries: Sequence[str] = TOPICS
) -> DataFrame:
    """Create the topics DataFrame for the tweet ingest from a list of queries."""
    query_array = lit(sorted(set(queries))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(query_array).alias("query"))


def union_messages(posts: DataFrame, pages: DataFrame) -> DataFrame:
    """Union all polled posts and tweets in one schema, without limits, filters or deduplication."""
    post_rows = posts.select(
        *_post_base_columns(POST_TEXT_CHARS),
        from_epoch_seconds(col("created_utc")).alias("timestamp"),
        _post_author(),
        "fetched_at",
        "subreddit",
        "score",
        "num_comments",
        "url",
    )
    tweet_rows = flatten_tweets(pages).select(
        *_tweet_base_columns(),
        coalesce("created_at", "fetched_at").alias("timestamp"),
        _tweet_author(),
        "fetched_at",
        "lang",
        fields.like_count("public_metrics").alias("like_count"),
    )
    return union_all(post_rows, tweet_rows)


def ingest_counts(*feeds: DataFrame) -> DataFrame:
    """Count messages per source."""
    return union_all(*feeds).groupBy("source").agg(F.count("*").alias("messages"))


def ingest_funnel(posts: DataFrame, pages: DataFrame, topics: DataFrame) -> DataFrame:
    """Count the rows remaining after each ingest rule, per ``feed``, numbered by ``step``."""
    count_all = F.count("*")
    post_counts = posts.groupBy("fetched_at", "id", "subreddit").agg(
        count_all.alias("copies")
    )
    top_posts = top_posts_per_community(filter_communities(posts))
    tweets = flatten_tweets(pages)
    matches = topic_matches(pages, topics)
    return union_all(
        _count_funnel_stages(
            post_counts,
            "posts",
            1,
            landed=coalesce(F.sum("copies"), lit(0)),
            distinct=count_all,
            monitored=count_if(col("subreddit").isin(*COMMUNITIES)),
        ),
        _count_funnel_stages(
            top_posts,
            "posts",
            4,
            top_ten=count_all,
            long_enough=count_if(has_min_length(fields.compose_text())),
        ),
        _count_funnel_stages(tweets, "tweets", 1, landed=count_all),
        _count_funnel_stages(
            deduplicate_tweets(tweets),
            "tweets",
            2,
            distinct=count_all,
            english_original=count_if(is_original()),
        ),
        _count_funnel_stages(matches, "tweets", 4, topic_matches=count_all),
        _count_funnel_stages(
            recent_tweets_per_topic(matches),
            "tweets",
            5,
            top_ten=count_all,
            long_enough=count_if(has_min_length("text")),
        ),
    )


def _count_funnel_stages(
    df: DataFrame, feed: str, first_step: int, **counts: Column
) -> DataFrame:
    """Count consecutive funnel stages in a single pass over ``df``."""
    stages = [
        struct(
            lit(name).alias("stage"), lit(step).alias("step"), count.alias("remaining")
        )
        for step, (name, count) in enumerate(counts.items(), start=first_step)
    ]
    stage_counts = df.agg(array(*stages).alias("stages"))
    return stage_counts.select(lit(feed).alias("feed"), inline_outer("stages"))


def _post_base_columns(max_chars: int) -> list[Column]:
    return [
        fields.prefix_id(FORUM_SOURCE, col("id")).alias("id"),
        truncate_text(fields.compose_text(), max_chars).alias("text"),
        lit(FORUM_SOURCE).alias("source"),
    ]


def _post_author() -> Column:
    return fields.default_author(col("author"), "", fields.DELETED_AUTHOR).alias(
        "user_id"
    )


def _tweet_base_columns() -> list[Column]:
    return [
        fields.prefix_id(TWEET_SOURCE, col("id")).alias("id"),
        col("text"),
        lit(TWEET_SOURCE).alias("source"),
    ]


def _tweet_author() -> Column:
    return fields.default_author(col("author_id"), 0, fields.UNKNOWN_AUTHOR).alias(
        "user_id"
    )
