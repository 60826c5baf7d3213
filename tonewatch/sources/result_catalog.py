"""A plain catalog table of documents that can also be written to with SQL.

For a table that jobs append to, compact and delete from, use ``sources.result_table.ResultTable``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tonewatch import schemas


def ensure_result_table(spark: SparkSession, table_name: str, path: str) -> bool:
    """Create the document table at ``path`` unless it exists. Return whether it was created."""
    if spark.catalog.tableExists(table_name):
        return False
    schema = DataType.fromDDL(schemas.DOCUMENT)
    spark.catalog.createTable(table_name, path=path, source="parquet", schema=schema)
    return True


def load_documents(documents_df: DataFrame, table_name: str) -> None:
    """Append documents to the named table, matching columns by name."""
    columns = documents_df.sparkSession.table(table_name).columns
    documents_df.select(*columns).write.insertInto(table_name)
