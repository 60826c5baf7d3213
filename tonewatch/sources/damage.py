"""Detect unreadable landed Parquet files so that they do not block the valid ones."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Result = TypeVar("Result")

EMPTY_FILE = "The file is empty"

_READ_FAILURE_PATTERN = re.compile(r"\[FAILED_READ_FILE.*? reading file (\S+)\. .*")


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the data files in a directory, with their ``path`` and an ``empty`` flag.

    No file is opened. A scan silently skips empty files, so they appear only in its file listing.
    """
    scan_df = spark.read.load(folder, "binaryFile", recursiveFileLookup="true")
    listed_paths = pa.table(
        {"path": pa.array(map(_uri_to_path, scan_df.inputFiles()), pa.string())}
    )
    non_empty_df = scan_df.select("path", lit(False).alias("empty"))
    return (
        spark.createDataFrame(listed_paths)
        .join(non_empty_df, "path", "left")
        .fillna({"empty": True})
    )


def read_files(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read the given Parquet files."""
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.load(
        _escape_glob_paths(paths), "parquet", schema, recursiveFileLookup="true"
    )


def without_damaged(
    spark: SparkSession,
    landed: Sequence[Row],
    schema: str,
    work: Callable[[DataFrame], Result],
) -> tuple[Result, dict[str, str]]:
    """Run ``work`` on the readable files from ``list_landed_files``.

    Return its result and the reason each other file was skipped. Files are validated only after
    a read fails, so valid input adds no overhead. ``work`` is then retried, so it must be
    idempotent. Any other kind of failure is re-raised.
    """
    paths = [file.path for file in landed if not file.empty]
    invalid_files, validated = {
        file.path: EMPTY_FILE for file in landed if file.empty
    }, False
    while True:
        try:
            return (
                work(
                    read_files(
                        spark, [p for p in paths if p not in invalid_files], schema
                    )
                ),
                invalid_files,
            )
        except (Py4JJavaError, PySparkException) as error:
            error_match = _READ_FAILURE_PATTERN.search(str(error))
            failed_path = error_match and _uri_to_path(error_match[1])
            if failed_path not in paths or failed_path in invalid_files:
                raise
            if not validated:
                invalid_files, validated = (
                    invalid_files | _find_invalid_files(spark, paths, schema),
                    True,
                )
            # Only Spark detects subtler type mismatches, such as a different numeric width.
            invalid_files.setdefault(failed_path, error_match[0])


def _find_invalid_files(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> dict[str, str]:
    """Decode every file on the executors to find corruption and type mismatches in one pass."""
    expected_types = dict(
        _get_leaf_column_types("", to_arrow_type(DataType.fromDDL(schema)))
    )

    def get_validation_error(content: pa.Buffer) -> str | None:
        try:
            parquet_file = pq.ParquetFile(pa.BufferReader(content))
            for name, actual_type in _get_leaf_column_types(
                "", pa.struct(parquet_file.schema_arrow)
            ):
                if (
                    parquet_file.metadata.num_rows
                    and expected_types.get(name, actual_type) != actual_type
                ):
                    return f"The column {name[1:]} holds {actual_type}, not {expected_types[name]}"
            for _ in parquet_file.iter_batches():
                pass
        except (pa.ArrowException, OSError) as error:
            return str(error)
        return None

    def validate_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                if reason := get_validation_error(content.as_buffer()):
                    yield pa.record_batch({"path": [path.as_py()], "reason": [reason]})

    contents_df = spark.read.load(
        _escape_glob_paths(paths), "binaryFile", recursiveFileLookup="true"
    )
    invalid_df = contents_df.select("path", "content").mapInArrow(
        validate_files, "path string, reason string"
    )
    return dict(invalid_df.collect())


def _get_leaf_column_types(
    name: str, data_type: pa.DataType
) -> Iterator[tuple[str, str]]:
    """Classify leaf columns as text or numbers. Spark never reads one as the other."""
    if pa.types.is_struct(data_type):
        for field in data_type:
            yield from _get_leaf_column_types(f"{name}.{field.name}", field.type)
    elif pa.types.is_list(data_type):
        yield from _get_leaf_column_types(name, data_type.value_type)
    elif pa.types.is_string(data_type) or pa.types.is_large_string(data_type):
        yield name, "text"
    elif pa.types.is_primitive(data_type) and not pa.types.is_null(data_type):
        yield name, "numbers"


def _uri_to_path(uri: str) -> str:
    return unquote(uri).replace(":///", ":/", 1)


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters, because Spark treats paths as glob patterns."""
    escapes = {ord(character): f"\\{character}" for character in "\\{}[]*?"}
    return [path.translate(escapes) for path in paths]
