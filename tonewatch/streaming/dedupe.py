"""Deduplicate re-polled messages while keeping edited versions in the results."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from tonewatch import schemas
from tonewatch.functions.text import text_digest
from tonewatch.functions.times import DAY, to_micros, micros_between
from tonewatch.operators.relational import latest_per_key, union_all
from tonewatch.operators.results import parse_accepted_messages, score_messages
from tonewatch.scoring.verdict import Scorer
from tonewatch.sources.result_table import ResultTable
from tonewatch.streaming.expiry import Expiry
from tonewatch.streaming.recent import with_recent_records, with_log_order
from tonewatch.streaming.runtime import start_stateful_query


class DedupedResults:
    """Store results, dropping records that repeat their id's previous text within ``horizon``.

    The horizon uses arrival time, so an old post that enters a listing is not lost. Duplicates are
    dropped before scoring. The state holds each id's last arrival time and a SHA-256 digest of its
    text. Batches must arrive in log order.

    Without an ``expiry``, state is never evicted, regardless of log timestamps. With an expiry equal
    to the horizon, the results are the same and the state holds only the ids in that window. If time
    moves back by more than the allowed lateness, a duplicate may be stored, but no message is lost.

    ``grouped_state`` suits large batches, such as during catch-up; see ``with_recent_records``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        scorer: Scorer,
        horizon: timedelta = DAY,
        expiry: Expiry | None = None,
        grouped_state: bool = False,
    ):
        self.results = ResultTable(spark, f"{path}/results", schemas.LOGGED_RESULT)
        self.scorer = scorer
        self.horizon = horizon
        self.expiry = expiry
        self.grouped_state = grouped_state

    def start(
        self, records: DataFrame, checkpoint: str, available_now: bool = False
    ) -> StreamingQuery:
        # Payloads bypass the stateful operator and are matched to its duplicate flags in each batch.
        flagged = union_all(
            records.select("seq", "arrived_at", "value"), self._repeats(records)
        )
        return start_stateful_query(
            flagged, self._store, checkpoint, available_now, "append"
        )

    def read(self) -> DataFrame:
        return self.results.read()

    def _repeats(self, records: DataFrame) -> DataFrame:
        messages = parse_accepted_messages(
            with_log_order(records), ("id", "text", "timestamp")
        )
        hashed = messages.withColumn("digest", text_digest("text"))
        current = get("recent", 0)
        previous = get("recent", 1)
        in_horizon = micros_between(
            previous["arrived_at"], current["arrived_at"]
        ) <= to_micros(self.horizon)
        columns = ["seq", "arrived_at", "digest"]
        return (
            with_recent_records(
                hashed, "id", columns, 1, None, self.expiry, self.grouped_state
            )
            .filter(in_horizon & current["digest"].eqNullSafe(previous["digest"]))
            .select(current["seq"].alias("seq"), lit(True).alias("repeat"))
        )

    def _store(self, flagged: DataFrame, load: str) -> bool:
        deduped = latest_per_key(flagged, ["seq"], ["repeat"]).filter(isnull("repeat"))
        return self.results.append(
            score_messages(parse_accepted_messages(deduped), self.scorer), load
        )
