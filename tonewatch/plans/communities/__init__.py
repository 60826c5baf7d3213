"""Plans for sentiment by community, topic, hashtag and author, and for changes to listed posts."""

from pyspark.sql import DataFrame, SparkSession

from tonewatch.jobs.summaries import refresh_table
from tonewatch.operators import authors, forum, search, tweets
from tonewatch.operators.ingest import latest_tweets
from tonewatch.plans import inputs
from tonewatch.sources.tables import read_table
from tonewatch.workspace import new_scratch_path


def community_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment per forum community, both unweighted and vote-weighted."""
    posts = read_table(spark, data_dir, "forum_posts")
    return forum.community_sentiment(posts, inputs.lexicon(spark, data_dir))


def hot_listing_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize post appearances in a community's top ten, with duration and votes gained."""
    return forum.sessionize_listings(read_table(spark, data_dir, "forum_posts"))


def post_edit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the version history of each post's text and flag edits that changed its sentiment."""
    posts = read_table(spark, data_dir, "forum_posts")
    history = forum.edit_history(posts, inputs.lexicon(spark, data_dir))
    return refresh_table(history, new_scratch_path(spark, "edits")).drop("text")


def match_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tweet to the monitored topics whose tokens all appear in it."""
    latest = latest_tweets(read_table(spark, data_dir, "tweet_pages"))
    matches = search.match_topics(latest, read_table(spark, data_dir, "search_topics"))
    return matches.selectExpr("query", "id AS tweet_id", "created_at", "lang")


def topic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute share of voice and sentiment for each monitored topic."""
    return tweets.topic_sentiment(
        read_table(spark, data_dir, "tweet_pages"),
        read_table(spark, data_dir, "search_topics"),
        inputs.lexicon(spark, data_dir),
    )


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, reach and sentiment for each hashtag."""
    pages = read_table(spark, data_dir, "tweet_pages")
    return tweets.hashtag_sentiment(pages, inputs.lexicon(spark, data_dir))


def tweet_metric_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tweet engagement metrics by day."""
    return tweets.metric_totals(read_table(spark, data_dir, "tweet_pages"))


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's activity, sentiment and transitions between positive and negative."""
    return authors.author_profiles(read_table(spark, data_dir, "scored_archive"))


def mention_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forum users by their influence in the mention graph."""
    return authors.mention_influence(read_table(spark, data_dir, "scored_archive"))
