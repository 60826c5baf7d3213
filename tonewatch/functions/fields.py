"""Column expressions for message and result fields."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    format_string,
    lit,
    map_filter,
    nullif,
    try_element_at,
    upper,
    when,
)

from tonewatch.functions.text import truncate_text

# Placeholder user_id values set during ingestion when a post or tweet has no author.
DELETED_AUTHOR = "deleted"
UNKNOWN_AUTHOR = "unknown"

# Format string, emoji and truncation lengths for result preview log lines.
PREVIEW_FORMAT = "%s %s... → %s (%s)"
POSITIVE_FACE = "😊"
NEGATIVE_FACE = "😞"
OTHER_FACE = "😐"
PREVIEW_ID_CHARS = 25
PREVIEW_TEXT_CHARS = 60


def compose_text(
    title: Column | str = "title", body: Column | str = "selftext"
) -> Column:
    """Concatenate a post's title and body with a space, omitting a null or empty body."""
    return concat_ws(" ", title, nullif(body, lit("")))


def prefix_id(source: str, platform_id: Column) -> Column:
    """Build a message ID that is unique across platforms: '<source>_<id>'."""
    return concat(lit(f"{source}_"), platform_id.cast("string"))


def default_author(author: Column, sentinel: str | int, default: str) -> Column:
    """Cast the author to string, using ``default`` if it is null or the platform's ``sentinel``."""
    return when(author != sentinel, author.cast("string")).otherwise(default)


def is_named_author(user_id: Column) -> Column:
    """Return whether the author is a real account rather than null or a placeholder."""
    return user_id.isNotNull() & ~user_id.isin(DELETED_AUTHOR, UNKNOWN_AUTHOR)


def default_metrics(metrics: Column | str) -> Column:
    """Return the non-null engagement metrics, or an empty map if there are none."""
    non_null_metrics = map_filter(metrics, lambda _, count: count.isNotNull())
    return coalesce(non_null_metrics, create_map().cast("map<string,bigint>"))


def like_count(metrics: Column | str) -> Column:
    """Return the like count from the engagement metrics, or null if it is missing."""
    return try_element_at(metrics, lit("like_count"))


def tone(sentiment: Column) -> Column:
    """Map 'positive' to 1, 'negative' to -1 and any other label to 0."""
    return (
        when(sentiment == "positive", 1).when(sentiment == "negative", -1).otherwise(0)
    )


def label_counts(*labels: str) -> list[Column]:
    """Return one row-count aggregate per ``sentiment`` label, aliased to that label."""
    return [count_if(col("sentiment") == label).alias(label) for label in labels]


def format_preview(message_id: Column, sentiment: Column, confidence: Column) -> Column:
    """Format a result as a log line, such as '😊 reddit_1a2b... → POSITIVE (0.80)'."""
    emoji = (
        when(sentiment == "positive", POSITIVE_FACE)
        .when(sentiment == "negative", NEGATIVE_FACE)
        .otherwise(OTHER_FACE)
    )
    short_id = truncate_text(coalesce(message_id, lit("")), PREVIEW_ID_CHARS)
    confidence_str = format_string("%.2f", confidence)
    return format_string(
        PREVIEW_FORMAT, emoji, short_id, upper(sentiment), confidence_str
    )


def format_excerpt(text: Column) -> Column:
    """Truncate a result's text for display under its log line."""
    return concat(
        truncate_text(coalesce(text, lit("")), PREVIEW_TEXT_CHARS), lit("...")
    )
