"""Tests comparing column expressions with plain Python reference implementations."""

import json
import re
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, size, struct, unix_micros

from tests.support import column, make_df, make_log_records, rows
from tonewatch.functions import fields, text, times
from tonewatch.functions.json_values import parse_object
from tonewatch.operators.log_reports import profile_json_keys
from tonewatch.operators.messages import (
    decode_messages,
    decode_platform_messages,
    encode_messages,
)

FEW_EXAMPLES = settings(max_examples=4, deadline=None, database=None)

TEXTS = st.lists(
    st.text(
        st.sampled_from(text.WHITE_SPACE + "abcÉß7'’_-.#\"\\天😊\u0301"), max_size=30
    ),
    min_size=40,
    max_size=60,
)
TIMESTAMPS = st.lists(
    st.datetimes(datetime(1960, 1, 1), datetime(2100, 1, 1), timezones=st.just(UTC)),
    min_size=40,
    max_size=60,
)


@FEW_EXAMPLES
@given(TEXTS)
def test_text_expressions_match_python(spark, texts):
    result_col = struct(
        text.strip_text("value").alias("stripped"),
        text.is_blank("value").alias("blank"),
        text.truncate_text("value", 5).alias("cut"),
        text.split_into_chunks("value", 4).alias("pieces"),
        text.tokenize("value").alias("tokens"),
    )
    assert column(spark, "string", texts, result_col) == [
        {
            "stripped": value.strip(),
            "blank": not value.strip(),
            "cut": value[:5],
            "pieces": [value[start : start + 4] for start in range(0, len(value), 4)],
            "tokens": re.findall(r"[^\W_]+(?:'[^\W_]+)*", value.lower()),
        }
        for value in texts
    ]


def test_null_text_is_blank_and_has_no_tokens(spark):
    assert column(spark, "string", [None], text.is_blank("value")) == [True]
    assert column(spark, "string", [None], text.tokenize("value")) == [[]]


def test_very_long_token_does_not_overflow(spark):
    assert column(spark, "string", ["a'" * 200_000], size(text.tokenize("value"))) == [
        1
    ]


@pytest.mark.parametrize(
    ("find", "value", "found"),
    [
        (text.hashtags, "#Flood x#flood ##a_b #Été! # #", ["flood", "a_b", "été"]),
        (text.mentions, "U/Bob menu/x /u/a-b_1, u/u/c u/", ["bob", "a-b_1", "u", "c"]),
        (
            text.links,
            "http://a\u00a0(https://b https://c, http://a",
            ["http://a", "https://c,"],
        ),
    ],
)
def test_extracts_hashtags_mentions_and_links(spark, find, value, found):
    assert column(spark, "string", [value, None], find("value")) == [found, []]


def test_link_boundaries_match_python_whitespace(spark):
    separators = [*map(chr, range(0x3100)), "\ufeff", "😊", "http", ""]
    texts = [f"http://a{sep}https://b x{sep}http://{sep}" for sep in separators]
    expected = [
        [word for word in value.split() if word.startswith(("http://", "https://"))]
        for value in texts
    ]
    assert column(spark, "string", texts, text.links("value")) == expected


@FEW_EXAMPLES
@given(TIMESTAMPS)
def test_time_expressions_match_python(spark, timestamps):
    result_col = struct(
        times.iso_timestamp("value", offset=True).alias("iso"),
        (times.parse_timestamp(times.iso_timestamp("value")) == col("value")).alias(
            "round_trip"
        ),
        (times.from_epoch_seconds(unix_micros("value") / 1e6) == col("value")).alias(
            "from_seconds"
        ),
        times.utc_day("value").alias("day"),
        times.utc_week("value").alias("week"),
        times.iso_timestamp(times.period_start("value", times.HOUR), offset=True).alias(
            "hour"
        ),
    )
    assert column(spark, "timestamp", timestamps, result_col) == [
        {
            "iso": timestamp.isoformat(),
            "round_trip": True,
            "from_seconds": True,
            "day": timestamp.date(),
            "week": timestamp.date() - timedelta(days=timestamp.weekday()),
            "hour": timestamp.replace(minute=0, second=0, microsecond=0).isoformat(),
        }
        for timestamp in timestamps
    ]


def test_parses_only_valid_iso_timestamps(spark):
    valid = {
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        "2024-02-29T00:00:00.25Z": datetime(2024, 2, 29, 0, 0, 0, 250_000, tzinfo=UTC),
        "2024-01-01T00:00:00+05:30": datetime(2023, 12, 31, 18, 30, tzinfo=UTC),
        "2024-01-01T00:00:00.000001-08:00": datetime(
            2024, 1, 1, 8, 0, 0, 1, tzinfo=UTC
        ),
    }
    invalid = [
        None,
        "",
        "2024",
        "2024-02-30T10:00:00",
        "2024-02-14 09:30:00",
        "2024-02-14T24:00:00",
        "2024-02-14T09:30:60",
        "2024-02-14T09:30:00.",
        "2024-02-14T09:30:00.1234567",
        "2024-02-14T09:30:00+0530",
        "2024-02-14T09:30:00\n",
    ]
    parsed = column(
        spark, "string", [*valid, *invalid], times.parse_timestamp(col("value"))
    )
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_invalid_epoch_seconds_return_null(spark):
    day = times.utc_day(times.from_epoch_seconds(col("value")))
    assert column(spark, "double", [1e300, float("nan"), -0.5], day) == [
        None,
        None,
        date(1969, 12, 31),
    ]


def test_formats_preview_line(spark):
    results_df = make_df(
        spark,
        "id string, sentiment string, confidence double",
        {"id": "x" * 30, "sentiment": "positive", "confidence": 0.625},
        {"id": None, "sentiment": "error", "confidence": 0.0},
    )
    preview_col = fields.format_preview(col("id"), col("sentiment"), col("confidence"))
    assert rows(results_df.select(preview_col)) == [
        (f"😊 {'x' * 25}... → POSITIVE (0.63)",),
        ("😐 ... → ERROR (0.00)",),
    ]


def test_parse_object_requires_single_complete_json_object(spark):
    # Synthetic, intentionally malformed JSON.
    malformed = [
        None,
        "",
        "null",
        "12",
        '"text"',
        '[{"id": "a"}]',
        '{"id": "a"',
        '{"id": "a", "text": "cut',
        '{"id": "a"} trailing',
        '{"id": "a"}{"id": "b"}',
        '{"id": "a"},{"id": "b"}]',
        '{"id": "a"},null]} junk',
        '{"id": "a"}],"items":[{"id": "b"}',
        '{"id": "a"},{}],"more":[1',
        '{"id": "a",}',
        "{'id': 'a'}",
        '{"id": NaN}',
        '{"other": "\\x", "id": "a"}',
    ]
    values = [*malformed, "{}", ' {"id": "a"}\n', '{"ID": "a", "unreadable": "x"}']
    parsed = column(
        spark, "string", values, parse_object(col("value"), "struct<id: string>")
    )
    assert parsed == [*[None] * len(malformed), {"id": None}, {"id": "a"}, {"id": None}]


def test_json_key_profile_uses_last_value_of_duplicate_key(spark):
    payload = b'{"a": 1, "s": "12", "a": null, "o": {"k": 1, "k": 2}, "": [], "q\\"": true, "n": -1e3}'
    profile_df = profile_json_keys(make_log_records(spark, payload, {}, b"[]"))
    assert rows(profile_df, "json_key", "json_type", "records", "share") == [
        ("", "array", 1, 0.5),
        ("a", "null", 1, 0.5),
        ("n", "number", 1, 0.5),
        ("o", "object", 1, 0.5),
        ('q"', "boolean", 1, 0.5),
        ("s", "string", 1, 0.5),
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    records_df = make_log_records(
        spark,
        {
            "id": 7,
            "text": {"b": [1, True]},
            "score": "12",
            "num_comments": 3,
            "metrics": [1],
        },
        {"score": 1.5, "metrics": {"reply_count": "x", "like_count": 2**62}, "id": "b"},
        b'{"id": "\xff", "score": 1}',
    )
    decoded_df = decode_platform_messages(records_df)
    assert rows(
        decoded_df,
        "seq",
        "malformed",
        "id",
        "text",
        "score",
        "num_comments",
        "like_count",
    ) == [
        (1, False, "7", '{"b":[1,true]}', None, 3, None),
        (2, False, "b", None, None, None, 2**62),
        (3, True, None, None, None, None, None),
    ]


@FEW_EXAMPLES
@given(st.lists(st.none() | st.text(max_size=30), min_size=30, max_size=40))
def test_encode_decode_round_trip(spark, texts):
    messages = [
        {"seq": seq, "id": str(seq), "text": value} for seq, value in enumerate(texts)
    ]
    encoded_df = encode_messages(
        make_df(spark, "seq int, id string, text string", *messages), keep=["seq"]
    )
    assert [json.loads(value) for _, value in rows(encoded_df)] == [
        {"id": message["id"], "text": message["text"]} for message in messages
    ]
    assert rows(decode_messages(encoded_df), "seq", "text") == list(enumerate(texts))
