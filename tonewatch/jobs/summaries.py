"""Materialize summary tables for downstream consumers."""

from pyspark.sql import DataFrame

from tonewatch.operators.dashboard import dashboard_panels
from tonewatch.sources.batch_table import BatchTable


def refresh_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back.

    Readers see the previous version until the new one is committed.
    """
    table = BatchTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def refresh_dashboard(
    documents: DataFrame, stop_words: DataFrame, path: str
) -> DataFrame:
    """Recompute the dashboard's panels from the result store."""
    return refresh_table(dashboard_panels(documents, stop_words), path)
