"""Export results to a search index from the executors and record each document's status."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, to_json

from tonewatch.functions.times import iso_timestamp
from tonewatch.schemas import RESULT_FIELDS
from tonewatch.sources.batch_table import BatchTable
from tonewatch.sources.search_index import FIELD_TYPES, IndexClient

EXPORT_STATUS_SCHEMA = "seq bigint, status string, reason string"

BULK_SIZE = 2000


@dataclass(frozen=True)
class IndexTarget:
    """Export settings: a client factory, the target index name and the source log name.

    Documents are keyed by ``<log>:<seq>``, so task retries and repeated exports overwrite
    documents instead of duplicating them, and multiple logs can share an index.
    """

    connect: Callable[[], IndexClient]
    index: str
    log: str

    def ensure(self) -> None:
        """Create the index with its field mappings if it does not exist."""
        self.connect().ensure_index(self.index, FIELD_TYPES)


def index_results(
    results: DataFrame, target: IndexTarget, bulk_size: int = BULK_SIZE
) -> DataFrame:
    """Lazily index the results and return their statuses. Every evaluation resends them.

    Each task opens one client and sends bulk requests. If ``raw_timestamp`` is present, it is sent
    unchanged as the timestamp, since the index is responsible for validating it.
    """
    if "raw_timestamp" in results.columns:
        documents = results.withColumn("timestamp", col("raw_timestamp"))
    else:
        documents = results.withColumn(
            "timestamp", iso_timestamp("timestamp", offset=True)
        )

    def index_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = target.connect()
        for batch in batches:
            for start in range(0, len(batch), bulk_size):
                chunk = batch.iloc[start : start + bulk_size]
                keys = [f"{target.log}:{seq}" for seq in chunk.seq]
                errors = client.put(target.index, list(zip(keys, chunk.document)))
                statuses = [
                    "indexed" if error is None else "refused" for error in errors
                ]
                yield pd.DataFrame(
                    {"seq": chunk.seq, "status": statuses, "reason": errors}
                )

    payload = to_json(struct(*RESULT_FIELDS), {"ignoreNullFields": "false"}).alias(
        "document"
    )
    return documents.select("seq", payload).mapInPandas(
        index_partition, EXPORT_STATUS_SCHEMA
    )


def export_results(
    results: DataFrame, target: IndexTarget, status_path: str, load: str
) -> BatchTable:
    """Create the index if needed, export the results, and append their statuses to a table."""
    target.ensure()
    status_table = BatchTable(results.sparkSession, status_path, EXPORT_STATUS_SCHEMA)
    status_table.append(index_results(results, target), load)
    return status_table
