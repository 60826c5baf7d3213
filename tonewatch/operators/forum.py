"""Analytics on polled forum listings: sentiment, top-ten sessions and edit history."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    greatest,
    isnotnull,
    lag,
    length,
    lit,
    lower,
    max_by,
    min_by,
    try_divide,
    unix_micros,
    when,
)

from tonewatch.functions.fields import compose_text, label_counts, tone
from tonewatch.functions.text import is_blank, split_into_chunks, text_digest
from tonewatch.functions.times import (
    QUARTER_HOUR,
    from_epoch_seconds,
    to_micros,
    micros_between,
    period_number,
    utc_day,
)
from tonewatch.operators.ingest import latest_posts, top_posts_per_community
from tonewatch.operators.ordered import (
    balanced_slice_id,
    sessionize_spans,
    with_lag_lead,
    with_running_sum,
)
from tonewatch.operators.relational import latest_per_key
from tonewatch.scoring.verdict import (
    CONFIDENCE_THRESHOLD,
    MODEL_WINDOW_CHARS,
    Scorer,
    thresholded_label,
    classify_text,
    score_sentiment,
)
from tonewatch.workspace import materialize

LISTING_SESSION_GAP = timedelta(minutes=20)


def community_sentiment(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate daily sentiment per community, unweighted and vote-weighted. Posts count once."""
    post_tone = tone(col("sentiment"))
    votes = greatest("score", lit(0)).cast("double")
    day = utc_day(from_epoch_seconds(col("created_utc"))).alias("day")
    return (
        score_sentiment(latest_posts(posts), scorer)
        .groupBy("subreddit", day)
        .agg(
            count("*").alias("posts"),
            *label_counts("positive", "negative", "neutral"),
            avg(post_tone).alias("net"),
            try_divide(F.sum(post_tone * votes), F.sum(votes)).alias("weighted_net"),
        )
    )


def sessionize_listings(
    posts: DataFrame, gap: timedelta = LISTING_SESSION_GAP
) -> DataFrame:
    """Sessionize each post's appearances in its community's top ten, with the score gained."""
    top_posts = top_posts_per_community(posts)
    spans = top_posts.groupBy("id", period_number("fetched_at", gap)).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        count("*").alias("polls"),
        F.min("listing_rank").alias("best_rank"),
        min_by("score", "fetched_at").alias("first_score"),
        max_by("score", "fetched_at").alias("last_score"),
    )
    score_gain = max_by("last_score", "last_seen") - min_by("first_score", "first_seen")
    return (
        sessionize_spans(spans, ["id"], "first_seen", "last_seen", gap)
        .groupBy("id", "burst")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("polls").alias("polls"),
            F.min("best_rank").alias("best_rank"),
            score_gain.alias("score_gain"),
        )
        .drop("burst")
    )


def edit_history(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Build an SCD Type 2 history of each post's text, with current and previous sentiment.

    Only the first snapshot of each version is scored.
    """
    polled = posts.select(
        "id", col("fetched_at").alias("valid_from"), compose_text().alias("text")
    )
    window_args = (
        ["id"],
        ["valid_from"],
        balanced_slice_id(polled, unix_micros("valid_from")),
    )
    snapshots = polled.distinct().withColumn("digest", text_digest("text"))
    with_previous = with_lag_lead(snapshots, *window_args, {"previous": ("digest", -1)})
    scored = score_sentiment(with_previous.filter("NOT digest <=> previous"), scorer)
    versions = materialize(
        scored.select("id", "valid_from", "text", "sentiment"), "versions"
    )
    history = with_lag_lead(
        with_running_sum(versions, *window_args, lit(1)),
        *window_args,
        {"valid_to": ("valid_from", 1), "previous_sentiment": ("sentiment", -1)},
    )
    return history.select(
        "id",
        col("running").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        length("text").alias("n_chars"),
        "sentiment",
        "previous_sentiment",
        "text",
    )


def find_poll_gaps(
    posts: DataFrame, pages: DataFrame, interval: timedelta = QUARTER_HOUR
) -> DataFrame:
    """Find gaps where a community feed or the tweet feed ``missed`` at least one poll."""
    polls = posts.selectExpr(
        "concat('r/', subreddit) AS feed", "fetched_at"
    ).unionByName(pages.selectExpr("'tweets' AS feed", "fetched_at"))
    # A poll cannot be missed within one period, so pre-aggregate to one row per feed and period.
    periods = polls.groupBy(
        "feed", period_number("fetched_at", interval).alias("period")
    ).agg(F.min("fetched_at").alias("gap_end"), F.max("fetched_at").alias("last_poll"))
    previous_poll = lag("last_poll").over(Window.partitionBy("feed").orderBy("period"))
    padded_gap = micros_between("gap_start", "gap_end") + to_micros(interval) // 2
    return (
        periods.select("feed", previous_poll.alias("gap_start"), "gap_end")
        .withColumn(
            "missed", call_function("div", padded_gap, lit(to_micros(interval))) - 1
        )
        .filter("missed >= 1")
    )


def truncation_impact(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Compare truncated and full-text sentiment for posts longer than the model window."""
    # Null out short texts but keep their rows, since one may be the post's latest version.
    text = compose_text()
    long_text = when((length(text) > MODEL_WINDOW_CHARS) & ~is_blank(text), text).alias(
        "text"
    )
    long_posts = (
        latest_per_key(
            posts.select("id", "fetched_at", long_text), ["id"], ["fetched_at"]
        )
        .filter(isnotnull("text"))
        .select("id", "text", length("text").alias("n_chars"))
    )
    for prefix, max_chars in (("cut", MODEL_WINDOW_CHARS), ("full", None)):
        long_posts = (
            score_sentiment(long_posts, scorer, max_chars=max_chars)
            .withColumnsRenamed(
                {name: f"{prefix}_{name}" for name in ("sentiment", "confidence")}
            )
            .drop("is_blank")
        )
    changed = col("cut_sentiment") != col("full_sentiment")
    return long_posts.drop("text").withColumn("changed", changed)


def classify_whole_posts(
    posts: DataFrame, scorer: Scorer, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Score each post's full text with a binary classifier, in chunks that fit the model window.

    Chunk probabilities are averaged, weighted by length. Chunks stay in their post's partition,
    so aggregating them needs no shuffle.
    """
    chunks = latest_posts(posts).select(
        "id", explode_outer(split_into_chunks("text", MODEL_WINDOW_CHARS)).alias("text")
    )
    score = col("prediction.score")
    chunk_p_positive = when(lower("prediction.label") == "positive", score).otherwise(
        1 - score
    )
    weight = when(score.isNotNull(), length("text"))
    post_scores = (
        classify_text(chunks, scorer)
        .groupBy("id")
        .agg(
            count_if(~col("is_blank")).cast("int").alias("pieces"),
            count("prediction.error").cast("int").alias("failed"),
            try_divide(F.sum(chunk_p_positive * weight), F.sum(weight)).alias(
                "p_positive"
            ),
        )
    )
    p_positive = col("p_positive")
    confidence = coalesce(greatest(p_positive, 1 - p_positive), lit(0.0))
    label = when(p_positive > 0.5, "positive").otherwise("negative")
    all_failed = (col("pieces") > 0) & p_positive.isNull()
    sentiment = when(all_failed, "error").otherwise(
        thresholded_label(label, confidence, threshold)
    )
    return post_scores.withColumns({"sentiment": sentiment, "confidence": confidence})
