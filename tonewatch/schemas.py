"""Explicit schemas for all data the jobs read and write. Schema inference is never used."""

POST = (
    "id string, subreddit string, title string, selftext string, created_utc double, "
    "author string, score bigint, num_comments bigint, url string, listing_rank int, "
    "fetched_at timestamp"
)

TWEET = (
    "id bigint, text string, created_at timestamp, author_id bigint, "
    "public_metrics map<string,bigint>, lang string, is_retweet boolean"
)

TWEET_PAGE = f"page_no bigint, fetched_at timestamp, data array<struct<{TWEET}>>"

LANDED_LINE = "line_no bigint, file_name string, feed string, line string"

# A message log record: its offset, append timestamp and payload (a UTF-8 JSON object).
LOG_RECORD = "seq bigint, arrived_at timestamp, value binary"

# String fields common to all messages. Each platform adds its own fields alongside them.
MESSAGE_FIELDS = ("id", "text", "source", "timestamp", "user_id")

FORUM_MESSAGE = (
    "id string, text string, source string, subreddit string, timestamp string, "
    "user_id string, score bigint, num_comments bigint, url string"
)

TWEET_MESSAGE = (
    "query string, id string, text string, source string, timestamp string, user_id string, "
    "metrics map<string,bigint>"
)

RESULT_FIELDS = (*MESSAGE_FIELDS, "sentiment", "confidence")

RESULT = (
    "id string, text string, source string, timestamp timestamp, user_id string, "
    "sentiment string, confidence double"
)

# A result with its source log offset, as written by the scoring jobs.
LOGGED_RESULT = f"seq bigint, arrived_at timestamp, {RESULT}"

# A result with the key assigned by a document store.
DOCUMENT = f"doc_no bigint, {RESULT}"

REJECT = (
    "seq bigint, arrived_at timestamp, id string, text string, source string, "
    "raw_timestamp string, user_id string, sentiment string, confidence double, "
    "reason string, value binary"
)

RATED_MESSAGE = "example_id bigint, text string, source string, rating string, fold int"

LEXICON = "term string, weight int"

MODEL_WEIGHTS = "name string, layer string, weights array<double>, bias double"

MODEL_FILE = "file_name string, content binary"

STOP_WORD = "word string"

TOPIC = "query string, is_default boolean"

SAVED_SEARCH = (
    "search_name string, query string, match_mode string, source string, sentiment string, "
    "from_ts timestamp, to_ts timestamp, min_confidence double"
)
