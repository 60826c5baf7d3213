"""Batch-score the message log into date-partitioned tables that can be rebuilt day by day."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, struct, when

from tonewatch import schemas
from tonewatch.functions.times import utc_day
from tonewatch.operators.messages import filter_by_arrival_date
from tonewatch.operators.results import REJECT_REASON, score_records
from tonewatch.scoring.verdict import CONFIDENCE_THRESHOLD, Scorer
from tonewatch.sources import files
from tonewatch.sources.tables import repartition_scan, repartition_range_scan

_RESULTS, _REJECTS = "results", "rejects"
_PARTITION_COLUMNS = ("table", "arrival_day")


class DailyResults:
    """Results and rejects, partitioned as ``<path>/table=<results|rejects>/arrival_day=<day>``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def results(self) -> DataFrame:
        return self._read(_RESULTS, schemas.LOGGED_RESULT)

    def rejects(self) -> DataFrame:
        return self._read(_REJECTS, schemas.REJECT)

    def rebuild(
        self,
        records: DataFrame,
        scorer: Scorer,
        first_day: date | None = None,
        last_day: date | None = None,
        threshold: float = CONFIDENCE_THRESHOLD,
    ) -> list[date]:
        """Score the records that arrived in the date range and overwrite only their partitions.

        Writes both tables in a single pass, with no shuffle. Returns the rebuilt dates. Partitions
        for dates that no longer have records in the log are left unchanged.
        """
        records = filter_by_arrival_date(records, first_day, last_day)
        records = (
            repartition_range_scan(records)
            if first_day or last_day
            else repartition_scan(records)
        )
        is_rejected = col("rejected")
        scored = score_records(records, scorer, threshold).select(
            "seq",
            "arrived_at",
            *schemas.RESULT_FIELDS,
            when(is_rejected, col("raw_timestamp")).alias("raw_timestamp"),
            when(is_rejected, REJECT_REASON).alias("reason"),
            "value",
            when(is_rejected, _REJECTS).otherwise(_RESULTS).alias("table"),
            utc_day("arrived_at").alias("arrival_day"),
        )
        obs = Observation()
        observed = scored.observe(
            obs, collect_set(struct(*_PARTITION_COLUMNS)).alias("parts")
        )
        writer = observed.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path, mode="overwrite", partitionBy=list(_PARTITION_COLUMNS)
        )

        written_partitions = {tuple(partition) for partition in obs.get["parts"]}
        days = sorted({day for _, day in written_partitions})
        for table in (_RESULTS, _REJECTS):
            existing_dirs = files.list_names(self.spark, self._folder(table))
            for day in days:
                # Clear stale rows: dynamic overwrite skips partitions that received no new rows.
                if (
                    (table, day) not in written_partitions
                    and f"arrival_day={day}" in existing_dirs
                ):
                    empty_df = scored.drop(*_PARTITION_COLUMNS).limit(0)
                    empty_df.write.parquet(
                        f"{self._folder(table)}/arrival_day={day}", "overwrite"
                    )
        return days

    def _folder(self, table: str) -> str:
        return f"{self.path}/table={table}"

    def _read(self, table: str, schema: str) -> DataFrame:
        schema = f"{schema}, arrival_day date"
        if not files.exists(self.spark, self._folder(table)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._folder(table))
