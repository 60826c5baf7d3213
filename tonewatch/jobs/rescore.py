"""Rescore results stored as 'error' and apply the corrections to their rollup."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tonewatch.jobs.store import DailyRollup
from tonewatch.scoring.verdict import Scorer, score_sentiment
from tonewatch.sources.batch_table import BatchTable

logger = logging.getLogger(__name__)

# A failed result's new prediction and the fields needed to update the rollup. Excludes the text.
CORRECTION_SCHEMA = (
    "key bigint, timestamp timestamp, source string, sentiment string, confidence double, "
    "old_confidence double"
)


@dataclass(frozen=True)
class RescoreReport:
    recovered: int
    still_failing: int


class ErrorRetry:
    """Rescores the failed rows in ``results``, identified by the unique ``key`` column.

    The two tables cannot be updated atomically, so new predictions are staged under ``path`` and
    then applied idempotently to each table. Each run first completes the previous one, which
    keeps the rollup eventually consistent with the results.
    """

    def __init__(
        self,
        results: BatchTable,
        rollup: DailyRollup | None,
        path: str,
        key: str = "doc_no",
    ):
        self.results = results
        self.rollup = rollup
        self.corrections = BatchTable(results.spark, path, CORRECTION_SCHEMA)
        self.key = key

    def run(self, scorer: Scorer) -> RescoreReport:
        """Rescore failed rows from their stored text. No other rows are passed to the scorer."""
        for last_batch in self.corrections.newest()[-1:]:
            self._apply(last_batch.name)
        column_renames = {self.key: "key", "confidence": "old_confidence"}
        failed = self._failed().withColumnsRenamed(column_renames)
        rescored = score_sentiment(failed.drop("sentiment"), scorer)
        changed = rescored.filter(
            "sentiment <> 'error' OR NOT confidence <=> old_confidence"
        )
        load = f"retry-{self.results.next_number()}-{self.corrections.next_number()}"
        self.corrections.append(changed, load)
        self._apply(load)

        recovered_count = (
            self.corrections.read_load(load).filter("sentiment <> 'error'").count()
        )
        report = RescoreReport(recovered_count, self._failed().count())
        logger.info(
            "Recovered %d results; %d still fail",
            report.recovered,
            report.still_failing,
        )
        return report

    def recovered(self) -> DataFrame:
        """Return the distinct keys of rows recovered from 'error' across all runs."""
        recovered_rows = self.corrections.read().filter("sentiment <> 'error'")
        return recovered_rows.select(col("key").alias(self.key)).distinct()

    def _failed(self) -> DataFrame:
        return self.results.read().filter("sentiment = 'error'")

    def _apply(self, load: str) -> None:
        corrections = self.corrections.read_load(load)
        prediction = struct("sentiment", "confidence")
        updates = (
            corrections.groupBy("key").agg(F.max(prediction)).toDF(self.key, "new")
        )
        needs_update = (col("sentiment") == "error") & (prediction != col("new"))
        if self._failed().join(updates, self.key).filter(needs_update).isEmpty():
            return
        if self.rollup:
            old_values = {
                "sentiment": lit("error"),
                "confidence": col("old_confidence"),
            }
            self.rollup.merge(
                corrections, load, withdrawn=corrections.withColumns(old_values)
            )
        updated_prediction = when(needs_update, col("new")).otherwise(prediction)
        new_values = {
            name: updated_prediction[name] for name in ("sentiment", "confidence")
        }
        self.results.rewrite(
            lambda df: df.join(updates, self.key, "left").withColumns(new_values)
        )
