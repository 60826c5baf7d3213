"""Helpers for adding columns to DataFrames with arbitrary existing column names."""

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, substring
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tonewatch.functions.text import text_digest
from tonewatch.operators.relational import top_per_group

# Maximum number of values converted to Python objects at a time.
_SLICE_ROWS = 128


def make_arrow_udf(
    spark: SparkSession, function: Callable, return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``function`` on every value, including nulls.

    Each Python worker unpickles ``function`` once and reuses it, with any model or cache it holds.
    """
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(function)})
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = broadcast.value
        if "function" not in cache:
            cache["function"] = cloudpickle.loads(cache["pickled"])
        for batch in batches:
            chunks = (
                batch[i : i + _SLICE_ROWS]
                for i in range(0, len(batch) or 1, _SLICE_ROWS)
            )
            yield pa.concat_arrays(
                [
                    pa.array(map(cache["function"], chunk.to_pylist()), arrow_type)
                    for chunk in chunks
                ]
            )

    # Marked nondeterministic only to stop the optimizer from evaluating the UDF more than once.
    return arrow_udf(apply, spark_type).asNondeterministic()


def sanitize_utf8(column: str = "text") -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD so Python can decode it."""
    return make_valid_utf8(col(column).cast("string"))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of ``struct`` as columns, overwriting any with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def document_key() -> Column:
    """Build a composite key from ``doc_id`` and 128 bits of the text's SHA-256.

    The key identifies a document even if ids are null or duplicated. Null struct fields compare
    equal.
    """
    text_hash = substring(text_digest(col("text").cast("string")), 1, 16)
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("variant")
    )


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``key``. Duplicates are also dropped map-side, before the shuffle."""
    return top_per_group(df, ["key"], ["key.variant"], 1).drop("rank")
