"""A persistent lexical index that supports incremental loads.

Shards store only counts, and term weights are computed at query time. Loads are therefore
append-only, and scores match those of an index built over the whole corpus at once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tonewatch.llm.lexical_search import (
    SHARD_BYTES,
    SHARD_SCHEMA,
    LexicalIndex,
    index_from_postings,
    build_postings,
)
from tonewatch.sources.batch_table import BatchTable


class StoredIndex:
    """An index stored at ``path``, created empty if it does not exist. Assumes a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path, f"shard string, {SHARD_SCHEMA}")

    def add(self, docs: DataFrame, load: str, shard_bytes: int = SHARD_BYTES) -> bool:
        """Index the documents without a shuffle. Return False if ``load`` was already added.

        Edge cases are handled as in ``build_index``, so an id in two loads counts as two documents.
        """
        shard_id = concat_ws("/", lit(load), "shard")
        return self.table.append(
            build_postings(docs, shard_bytes).withColumn("shard", shard_id), load
        )

    def read(self) -> LexicalIndex:
        """Return an index snapshot for ``lexical_search.search``, unaffected by later loads."""
        return index_from_postings(self.table.read())
