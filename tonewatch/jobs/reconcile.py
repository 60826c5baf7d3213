"""Reconcile the result table with the message log, fixing missing and duplicate results."""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from tonewatch.jobs.erasure import rows_to_erase
from tonewatch.operators.results import (
    parse_accepted_messages,
    parse_messages,
    score_messages,
)
from tonewatch.scoring.verdict import Scorer
from tonewatch.streaming.scoring import ResultStore
from tonewatch.workspace import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReconcileReport:
    """The audit findings before any repairs, and the record count for each finding."""

    findings: DataFrame
    counts: dict[str, int]


def audit_results(
    records: DataFrame,
    results: DataFrame,
    erased_before: datetime | None = None,
    erased_authors: Sequence[str] = (),
) -> DataFrame:
    """Return each log record's ``seq`` and ``finding``, without scoring or shuffling any text.

    A record is 'missing', 'ok' or 'doubled' if it has zero, one or multiple results. No result is
    expected if it is 'rejected' (invalid timestamp) or 'erased' (matches a prior erasure's
    arguments). The only join key is ``seq``, so a message repeated in the log is not a duplicate.
    """
    messages = parse_messages(records, ("id", "timestamp", "user_id"))
    result_counts = results.groupBy("seq").agg(count("*").alias("copies"))
    joined = messages.select("seq", "rejected").join(result_counts, "seq", "left")
    absence_reason = lit("missing")
    if erased_before or erased_authors:
        erased = rows_to_erase(messages, erased_before, erased_authors)
        joined = joined.join(
            erased.select("seq", lit("erased").alias("absence")), "seq", "left"
        )
        absence_reason = coalesce("absence", absence_reason)
    finding = (
        when(col("rejected"), "rejected")
        .when(isnull("copies"), absence_reason)
        .when(col("copies") > 1, "doubled")
        .otherwise("ok")
    )
    return joined.select("seq", finding.alias("finding"))


def reconcile_results(
    records: DataFrame,
    store: ResultStore,
    scorer: Scorer,
    erased_before: datetime | None = None,
    erased_authors: Sequence[str] = (),
) -> ReconcileReport:
    """Score and append records missing from the store, and deduplicate results by ``seq``.

    ``records`` may be any subset of the log; other results are left unchanged. The table is
    rewritten only if duplicates are found. Each step commits atomically, so an interrupted run can
    be retried. Stop the scoring stream first, and exclude records that it has not yet consumed.
    """
    audit = audit_results(records, store.results.read(), erased_before, erased_authors)
    findings = materialize(audit, "findings")
    counts = dict(findings.groupBy("finding").count().collect())
    logger.info("Records by finding: %s", counts)

    def select_keys(finding: str) -> DataFrame:
        # Materialize so Spark knows the actual size and can broadcast the keys if small enough.
        return materialize(
            findings.filter(col("finding") == finding).select("seq"), finding
        )

    if "doubled" in counts:
        duplicate_keys = select_keys("doubled")
        store.results.rewrite(
            lambda df: df.join(duplicate_keys, "seq", "left_anti").union(
                df.join(duplicate_keys, "seq", "left_semi").dropDuplicates(["seq"])
            )
        )
    if "missing" in counts:
        missing = parse_accepted_messages(
            records.join(select_keys("missing"), "seq", "left_semi")
        )
        store.add(score_messages(missing, scorer), f"reconciled-{uuid.uuid4().hex}")
    return ReconcileReport(findings, counts)
