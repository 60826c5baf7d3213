"""A ledger of what the ingest jobs have published, stored as Parquet partitioned by poll day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tonewatch.functions.times import utc_day
from tonewatch.sources import files

# The IDs published for one channel of a poll. A listing with no published IDs also gets a row.
SENT_LISTING_SCHEMA = (
    "run string, source string, fetched_at timestamp, listing string, channel string, "
    "ids array<string>"
)

_PARTITION_COLUMNS = ("poll_day", "load")
_LEDGER_SCHEMA = f"{SENT_LISTING_SCHEMA}, poll_day string, load string"


class PublicationLedger:
    """Stores loads in ``<path>/poll_day=<day>/load=<load>/``.

    The marker file ``<path>/_done/<load>`` is written once a load is complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def has_load(self, load: str) -> bool:
        return files.exists(self.spark, f"{self.path}/_done/{load}")

    def append(self, entries_df: DataFrame, load: str) -> None:
        """Record a load idempotently: a retry overwrites the load's partitions."""
        output_df = entries_df.withColumns({"poll_day": _poll_day(), "load": lit(load)})
        writer = output_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.path, mode="overwrite", partitionBy=list(_PARTITION_COLUMNS)
        )
        files.write_text(self.spark, f"{self.path}/_done/{load}", "", replace=True)

    def read(self) -> DataFrame:
        return self._read([self.path])

    def before(self, load: str, polls_df: DataFrame) -> DataFrame:
        """Read other loads' entries for these polls' days. No other day is listed or scanned."""
        if not files.exists(self.spark, self.path):
            return self._read([])
        poll_days = polls_df.select(_poll_day()).distinct().collect()
        entries_df = self._read([f"{self.path}/poll_day={day}" for (day,) in poll_days])
        return entries_df.filter(col("load") != load)

    def _read(self, folders: list[str]) -> DataFrame:
        folders = [folder for folder in folders if files.exists(self.spark, folder)]
        if not folders:
            return self.spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)
        return (
            self.spark.read.schema(_LEDGER_SCHEMA)
            .option("basePath", self.path)
            .parquet(*folders)
        )


def _poll_day() -> Column:
    return coalesce(utc_day("fetched_at").cast("string"), lit("unknown"))
