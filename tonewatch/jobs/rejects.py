"""Replay rejects: move rows with repairable timestamps to the result table without rescoring."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    replace,
)

from tonewatch.functions.times import parse_timestamp
from tonewatch.sources.batch_table import CommitFolder
from tonewatch.streaming.scoring import ResultStore

logger = logging.getLogger(__name__)

# A rule that converts a rejected timestamp string to ISO 8601 if it matches the rule's format.
Repair = Callable[[Column], Column]

_LOAD_PREFIX = "repaired-"


def space_for_t(raw: Column) -> Column:
    """Replace the space between date and time with the ISO 8601 'T' separator."""
    return replace(raw, lit(" "), lit("T"))


def day_first(raw: Column) -> Column:
    """Convert ``DD/MM/YYYY HH:MM`` (UTC) to ISO 8601."""
    return regexp_replace(
        raw, r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$2-$1T$4:00"
    )


@dataclass(frozen=True)
class ReplayReport:
    repaired: int
    still_rejected: int


def replay_rejects(
    store: ResultStore, repairs: Sequence[Repair] = (space_for_t, day_first)
) -> ReplayReport:
    """Move repairable rejects to the results without rescoring, using the first successful repair.

    Results are appended idempotently before the rejects are rewritten, so an interrupted run can
    be retried. The scoring stream must not write to the store concurrently.
    """
    for batch in _list_repair_batches(store)[-1:]:
        store.add(store.results.scan([batch]), batch.name)
    candidates = [parse_timestamp(repair(col("raw_timestamp"))) for repair in repairs]
    repaired_timestamp = coalesce(*candidates, lit(None).cast("timestamp"))
    rejects = store.rejects.read().withColumn("timestamp", repaired_timestamp)
    repairable_count, total_count = rejects.agg(count("timestamp"), count("*")).first()
    if repairable_count:
        replayed_keys = read_repaired_results(store).select("seq")
        pending = rejects.filter(isnotnull("timestamp")).join(
            replayed_keys, "seq", "left_anti"
        )
        store.add(pending, f"{_LOAD_PREFIX}{uuid.uuid4().hex}")
        store.rejects.replace(rejects.filter(isnull("timestamp")))
    logger.info(
        "Repaired %d rejects; %d remain",
        repairable_count,
        total_count - repairable_count,
    )
    return ReplayReport(repairable_count, total_count - repairable_count)


def read_repaired_results(store: ResultStore) -> DataFrame:
    """Read the stored results that were recovered from rejects."""
    return store.results.scan(_list_repair_batches(store))


def _list_repair_batches(store: ResultStore) -> list[CommitFolder]:
    return [
        batch
        for batch in store.results.batches()
        if batch.name.startswith(_LOAD_PREFIX)
    ]
