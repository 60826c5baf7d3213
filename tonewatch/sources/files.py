"""Helpers for directory listings and small metadata files on Spark's configured file system."""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

# By default a file stream ignores files a week older than its newest, such as restored ones.
_UNLIMITED_FILE_AGE = "365000d"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    if not len(paths):
        return []
    # Fetch the paths as one string, '{path,path}', because each Py4J call has a fixed overhead.
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = paths[0].getParent().toString().rstrip("/")
    return sorted(f",{listing[1:-1]}".split(f",{parent}/")[1:])


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            _get_jvm_class(spark, "org.apache.commons.io.IOUtils").toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, replace: bool = False
) -> None:
    """Write a file atomically, creating its parent directory if needed."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    # Skip the local checksum file, which cannot be replaced atomically with its data file.
    if replace and fs.getScheme() == "file":
        fs = fs.getRawFileSystem()
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not replace:
        move_into_place(spark, temp_path, path)
    elif not fs.rename(hadoop_path, target_path := _get_fs_and_path(spark, path)[1]):
        # Unlike the local file system, HDFS needs OVERWRITE to rename onto an existing file.
        rename_enum = _get_jvm_class(spark, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = _get_jvm_class(spark, "org.apache.hadoop.fs.FileContext")
        file_context_class.getFileContext(fs.getUri(), fs.getConf()).rename(
            hadoop_path, target_path, options
        )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that other clients resolve it as Spark does."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def set_sequential_mtimes(spark: SparkSession, folder: str) -> None:
    """Set increasing mtimes on data files in name order, as streams read files in mtime order."""
    mtime_ms = 0
    names = [
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    ]
    for name in sorted(names, key=lambda name: (name.index("-", len("part-")), name)):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, mtime_ms, -1)


def move_into_place(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not exist yet."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path):
        raise FileExistsError(path)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, draft)[1], target_path):
        raise OSError(f"Could not rename {draft} to {path}")


def remove_at_exit(spark: SparkSession, scratch: str) -> None:
    """Mark a scratch directory created by this application for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch)
    fs.deleteOnExit(hadoop_path)


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory created by this application."""
    fs, hadoop_path = _get_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream the files at or under ``path``, regardless of age. Missing files are ignored."""
    folder, _, name = path.rstrip("/").rpartition("/")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    # The file source needs a directory or a glob, so pass a single file as a glob.
    source_path = f"{folder or '.'}/{{{name}}}" if fs.isFile(hadoop_path) else path
    defaults = {
        "recursiveFileLookup": "true",
        "ignoreMissingFiles": "true",
        "maxFileAge": _UNLIMITED_FILE_AGE,
    }
    reader_options = {**defaults, **options}
    # Spark accepts only one of these limits. The file limit wins because it is never a default.
    if "maxFilesPerTrigger" in reader_options:
        reader_options.pop("maxBytesPerTrigger", None)
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**reader_options)
        .load(source_path)
    )


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
