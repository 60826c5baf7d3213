"""Streaming ``lag``: return each record with the preceding records for its key, across batches.

Spark sends all of a key's rows in a batch to one stateful task, which a hot key would overload.
To avoid this skew, the log is first split into slices: position ranges whose size is bounded
regardless of key distribution. Most of a hot key's windows can be computed within a slice, so only
the boundary records (the first and last few per key and slice) need further processing. When log
positions are sparse, nearly every record is a boundary record, so each key's slices are then merged
into larger ranges called stretches. Only their boundary records reach the keyed state, which
computes the windows that span stretches and batches.

Python call overhead far exceeds the work for one slice or key. Slices are therefore hashed into a
fixed number of calls, and keys can be hashed into a fixed number of state rows, with one call each.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from tonewatch.functions.times import to_micros
from tonewatch.streaming.expiry import Expiry, with_inclusive_watermark

# Number of consecutive log positions (``turn`` values) per slice.
SLICE_TURNS = 1 << 16

# Number of consecutive slices per stretch.
STRETCH_SLICES = 1 << 14

# Hash buckets (Python calls) for a batch's slices. With sparse positions, a slice has few records.
SLICE_GROUPS = 1 << 10

# Maximum number of rows in grouped state. Changing this breaks existing checkpoints.
STATE_GROUPS = 1 << 10

# (turn, seq, deduplication marker, values as JSON, arrival time). The values are passed to Python
# as a single string because each column adds a conversion cost for every key.
Record = tuple[int, int, str | None, str, int]

# A key's entry for a log range: (head records, tail records not in the head, last arrival time).
BoundaryRecords = tuple[list[Record], list[Record], int]

# Per-key state: (last deduplication marker, values of the latest records, last arrival time).
History = tuple[str | None, list[str], int]
_EMPTY_HISTORY: History = (None, [], 0)

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_ENTRY_SCHEMA = "route string, entry string"
_KEYED = "key "
_SETTLED = "slice "
_CLOCK = "clock"


def with_log_order(records: DataFrame) -> DataFrame:
    """Ensure records have the log ordering column ``turn``, defaulting it to ``seq``."""
    return (
        records if "turn" in records.columns else records.withColumn("turn", col("seq"))
    )


def with_recent_records(
    records: DataFrame,
    key: str,
    columns: Sequence[str],
    depth: int,
    dedup_col: str | None = None,
    expiry: Expiry | None = None,
    grouped: bool = False,
) -> DataFrame:
    """Return a ``recent`` array of ``columns`` for each record and up to ``depth`` predecessors.

    The array is newest first. Records are ordered by ``turn`` and ``seq``, and batches must arrive
    in that order. A record is dropped if its ``key`` is null or its ``dedup_col`` equals that of
    the key's previous record. The state holds the last ``depth`` records per key. Start the query
    in append mode.

    With an ``expiry``, a key's history resets after a longer gap in ``arrived_at``, and idle keys
    are evicted from state. A record that is later than the expiry allows is still returned, but
    its predecessors may already have been evicted.

    With ``grouped``, the state has one row per hash bucket instead of one per key. Large batches
    are much faster, but a small batch rewrites every key in the buckets it touches. State with an
    expiry is bounded, so it is always grouped. Do not change this for an existing checkpoint.
    """
    if depth < 1:
        raise ValueError("depth must be at least 1")
    mark = col(dedup_col) if dedup_col else lit(None)
    arrival = coalesce(unix_micros("arrived_at"), lit(0)) if expiry else lit(0)
    session_gap = to_micros(expiry.after) if expiry else None
    serialized = records.where(isnotnull(key)).select(
        make_valid_utf8(col(key).cast("string")).alias("key"),
        "turn",
        "seq",
        make_valid_utf8(mark.cast("string")).alias("mark"),
        to_json(struct(*columns), _JSON_OPTIONS).alias("values"),
        arrival.alias("arrival"),
    )
    slice_size = SLICE_TURNS
    slice_bucket = _hash_to_group(
        col("turn") - pmod("turn", lit(slice_size)), SLICE_GROUPS
    )
    sliced = serialized.groupBy(slice_bucket.alias("slices")).applyInArrow(
        lambda table: _compute_slice_windows(table, depth, session_gap, slice_size),
        f"{_ENTRY_SCHEMA}, slice bigint",
    )
    sliced = sliced.withColumn(
        "stretch", col("slice") - pmod("slice", lit(STRETCH_SLICES))
    )
    stretch_bucket = _hash_to_group(struct("route", "stretch"), SLICE_GROUPS)
    entries = (
        sliced.drop("slice")
        .groupBy(stretch_bucket.alias("stretches"))
        .applyInArrow(
            lambda table: _merge_slices(table, depth, session_gap), _ENTRY_SCHEMA
        )
    )
    if expiry:
        # Only clock entries have an event time, so Spark never drops a record as late data.
        event_time = when(
            col("route") == _CLOCK, timestamp_micros(col("entry").cast("long"))
        )
        entries = with_inclusive_watermark(
            entries.withColumn("clock", event_time), "clock", expiry.lateness
        )
    if grouped or expiry:
        keyed = entries.withColumn(
            "group", _hash_to_group("route", STATE_GROUPS)
        ).groupBy("group")
        update_fn = partial(_across_slices_of_group, depth=depth, pause=session_gap)
        state_schema = "keys string"
    else:
        keyed = entries.groupBy("route")
        update_fn = partial(_compute_boundary_windows, depth=depth)
        state_schema = "mark string, earlier array<string>, heard bigint"
    timeout = (
        GroupStateTimeout.EventTimeTimeout if expiry else GroupStateTimeout.NoTimeout
    )
    windows = keyed.applyInPandasWithState(
        update_fn, "entry string", state_schema, "append", timeout
    )
    window_schema = ArrayType(records.select(*columns).schema)
    return windows.select(
        from_json("entry", window_schema, _JSON_OPTIONS).alias("recent")
    )


def _hash_to_group(value: Column | str, num_groups: int) -> Column:
    return pmod(xxhash64(value), lit(num_groups))


def _compute_slice_windows(
    table: pa.Table, depth: int, pause: int | None = None, slice_size: int = SLICE_TURNS
) -> pa.Table:
    """Return a boundary entry per key and slice, plus the windows completed within each slice.

    ``table`` holds whole slices of ``slice_size`` log positions, each processed independently.
    A key's first record may still prove to be a duplicate, so windows containing it are deferred.
    A gap of more than ``pause`` microseconds starts a new session with its own entry.
    """
    sorted_rows = sorted(
        zip(*[column.to_pylist() for column in table.columns]), key=itemgetter(0, 1, 2)
    )
    completed_route = f"{_SETTLED}{table['turn'][0]}"
    entries = []
    for (key, slice_id), key_rows in groupby(
        sorted_rows, lambda row: (row[0], row[1] // slice_size)
    ):
        for session in _split_into_sessions([row[1:] for row in key_rows], pause):
            deduped = _drop_consecutive_duplicates(session)
            boundary = [
                deduped[: depth + 1],
                deduped[depth + 1 :][-depth:],
                session[-1][4],
            ]
            entries.append((_KEYED + key, json.dumps(boundary), slice_id))
            if len(deduped) > depth + 1:
                values, completed_indices = [record[3] for record in deduped], range(
                    depth + 1, len(deduped)
                )
                entries += [
                    (completed_route, _serialize_window(values, i, depth), slice_id)
                    for i in completed_indices
                ]
    if pause is not None:
        entries.append((_CLOCK, str(max(row[-1] for row in sorted_rows)), 0))
    return pa.table(list(zip(*entries)), ["route", "entry", "slice"])


def _merge_slices(table: pa.Table, depth: int, pause: int | None) -> pa.Table:
    """Merge each key's boundary entries within a stretch. Other rows pass through unchanged."""
    grouped_entries = defaultdict(list)
    for route, entry, stretch in zip(*[column.to_pylist() for column in table.columns]):
        grouped_entries[route, stretch].append(entry)
    entries = []
    for (route, stretch), route_entries in grouped_entries.items():
        if len(route_entries) > 1 and route.startswith(_KEYED):
            route_entries, windows = _merge_adjacent_entries(
                route_entries, depth, pause
            )
            completed_route = f"{_SETTLED}{stretch} {route}"
            entries += [(completed_route, window) for window in windows]
        entries += [(route, entry) for entry in route_entries]
    return pa.table(list(zip(*entries)), ["route", "entry"])


def _merge_adjacent_entries(
    entries: list[str], depth: int, pause: int | None
) -> tuple[list[str], list[str]]:
    """Merge a key's adjacent entries into one per session. Also return newly completed windows."""
    sessions, windows = [], []
    for head, tail, last_arrival in _parse_and_sort_entries(entries):
        if not sessions or (pause is not None and head[0][4] - sessions[-1][2] > pause):
            sessions.append((head, tail, last_arrival))
            continue
        prev_head, prev_tail, _ = sessions.pop()
        merged = prev_head + prev_tail
        merged += _drop_consecutive_duplicates(head, merged[-1][2])
        values = [record[3] for record in merged]
        completed_indices = range(
            max(len(prev_head) + len(prev_tail), depth + 1), len(merged)
        )
        windows += [_serialize_window(values, i, depth) for i in completed_indices]
        sessions.append(
            (merged[: depth + 1], (merged[depth + 1 :] + tail)[-depth:], last_arrival)
        )
    return list(map(json.dumps, sessions)), windows


def _compute_boundary_windows(
    route: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState, depth: int
) -> Iterator[pd.DataFrame]:
    """Compute windows for a key's head records from its state. Completed windows pass through."""
    if route[0].startswith(_SETTLED):
        yield from (frame[["entry"]] for frame in frames)
        return
    entries = [entry for frame in frames for entry in frame["entry"]]
    history, windows = _update_history(
        state.get if state.exists else _EMPTY_HISTORY, entries, depth, None
    )
    state.update(history)
    if windows:
        yield pd.DataFrame({"entry": windows})


def _across_slices_of_group(
    _: tuple[int],
    frames: Iterator[pd.DataFrame],
    state: GroupState,
    depth: int,
    pause: int | None,
) -> Iterator[pd.DataFrame]:
    """Like ``_compute_boundary_windows``, for a hash bucket whose keys share one state row."""
    histories = json.loads(state.get[0]) if state.exists else {}
    entries, windows = defaultdict(list), []
    for frame in () if state.hasTimedOut else frames:
        for route, entry in zip(frame["route"].tolist(), frame["entry"].tolist()):
            if route.startswith(_KEYED):
                entries[route].append(entry)
            elif route != _CLOCK:
                windows.append(entry)
    for route, route_entries in entries.items():
        histories[route], new_windows = _update_history(
            histories.get(route, _EMPTY_HISTORY), route_entries, depth, pause
        )
        windows += new_windows
    if pause is not None:
        watermark_ms = state.getCurrentWatermarkMs()
        expires_at = {
            route: (last_arrival + pause) // 1000 + 1
            for route, (*_, last_arrival) in histories.items()
        }
        histories = {
            r: history
            for r, history in histories.items()
            if r in entries or expires_at[r] >= watermark_ms
        }
    if histories:
        state.update((json.dumps(histories),))
        if pause is not None:
            state.setTimeoutTimestamp(
                max(min(map(expires_at.get, histories)), watermark_ms + 1)
            )
    elif state.exists:
        state.remove()
    if windows:
        yield pd.DataFrame({"entry": windows})


def _update_history(
    history: History, entries: list[str], depth: int, pause: int | None
) -> tuple[History, list[str]]:
    """Apply entries to a key's history. Return the new history and the head records' windows."""
    mark, values, prev_arrival = history
    values, windows = list(values), []
    for head, tail, last_arrival in _parse_and_sort_entries(entries):
        if pause is not None and head[0][4] - prev_arrival > pause:
            mark, values = None, []
        prev_arrival = last_arrival
        for record in _drop_consecutive_duplicates(head, mark):
            values.append(record[3])
            windows.append(_serialize_window(values, len(values) - 1, depth))
        mark = (tail or head)[-1][2]
        values = [*values, *[tail_record[3] for tail_record in tail]][-depth:]
    return (mark, values, prev_arrival), windows


def _parse_and_sort_entries(entries: list[str]) -> list[BoundaryRecords]:
    """Parse a key's entries and sort by first record. Parsing one JSON array is much faster."""
    return sorted(
        json.loads(f"[{','.join(entries)}]"), key=lambda boundary: boundary[0][0][:2]
    )


def _split_into_sessions(
    records: list[Record], pause: int | None
) -> list[list[Record]]:
    """Split records into sessions wherever the gap between arrivals exceeds ``pause``."""
    if pause is None:
        return [records]
    split_indices = [
        i for i in range(1, len(records)) if records[i][4] - records[i - 1][4] > pause
    ]
    return [
        records[start:end] for start, end in pairwise([0, *split_indices, len(records)])
    ]


def _drop_consecutive_duplicates(
    records: Iterable[Record], mark: str | None = None
) -> list[Record]:
    deduped = []
    for record in records:
        if record[2] is None or record[2] != mark:
            deduped.append(record)
        mark = record[2]
    return deduped


def _serialize_window(values: list[str], index: int, depth: int) -> str:
    return f"[{','.join(reversed(values[max(index - depth, 0) : index + 1]))}]"
