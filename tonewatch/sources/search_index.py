"""Clients for the search index that results are exported to. They run inside Spark tasks."""

import json
import re
import time
import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Protocol
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tonewatch.functions.times import TIME_STRING_PATTERN
from tonewatch.operators.relational import latest_per_key
from tonewatch.sources import files

# Index mapping for the seven result fields.
FIELD_TYPES = {
    "id": "keyword",
    "text": "text",
    "source": "keyword",
    "timestamp": "date",
    "user_id": "keyword",
    "sentiment": "keyword",
    "confidence": "float",
}

# Backoff in seconds before each retry of the documents that an overloaded index did not accept.
RETRY_PAUSES = (0.5, 1, 2, 4, 8, 16)

_TIME_STRING = re.compile(TIME_STRING_PATTERN.replace(r"\z", r"\Z"), re.ASCII)


class IndexClient(Protocol):
    def ensure_index(self, index: str, field_types: Mapping[str, str]) -> None:
        """Create the index with these field types if it does not exist."""

    def put(self, index: str, documents: Sequence[tuple[str, str]]) -> list[str | None]:
        """Upsert ``(key, JSON)`` documents by key.

        Returns one entry per document: None if it was accepted, else the rejection reason. Raises
        if the index is unreachable, so that Spark retries the task.
        """


class ElasticsearchClient:
    """An Elasticsearch client that uses the bulk API of the ``elasticsearch`` package."""

    def __init__(self, url: str, **options):
        from elasticsearch import Elasticsearch

        self.cluster = Elasticsearch(url, **options)

    def ensure_index(self, index: str, field_types: Mapping[str, str]) -> None:
        if not self.cluster.indices.exists(index=index):
            properties = {
                name: {"type": field_type} for name, field_type in field_types.items()
            }
            self.cluster.indices.create(
                index=index, mappings={"properties": properties}
            )

    def put(self, index: str, documents: Sequence[tuple[str, str]]) -> list[str | None]:
        errors, pending = [None] * len(documents), list(range(len(documents)))
        for delay in (0, *RETRY_PAUSES):
            time.sleep(delay)
            operations = []
            for key, document in (documents[position] for position in pending):
                operations += [{"index": {"_id": key}}, document]
            items = self.cluster.bulk(index=index, operations=operations)["items"]
            responses, pending = zip(pending, (item["index"] for item in items)), []
            for position, response in responses:
                if response["status"] == 429 or response["status"] >= 500:
                    pending.append(position)
                elif "error" in response:
                    errors[position] = json.dumps(response["error"])
            if not pending:
                return errors
        raise ConnectionError(f"The index {index} is overloaded or unavailable")


class FolderIndex:
    """An index backed by a shared folder, for runs without a search cluster.

    Each request writes one JSON Lines file, and the latest line per key is the current document.
    Like a real index, it rejects documents with an invalid date field. ``root`` needs a URI scheme
    so that tasks and Spark's readers resolve the same location; ``connector`` adds it.
    """

    def __init__(self, root: str):
        if ":/" not in root:
            raise ValueError(
                f"{root} has no scheme, so each machine might read it differently"
            )
        self.root = root
        self.storage, self.folder = fs.FileSystem.from_uri(quote(root, safe=":/@"))

    def ensure_index(self, index: str, field_types: Mapping[str, str]) -> None:
        self.storage.create_dir(f"{self.folder}/{index}")
        if (
            self.storage.get_file_info(self._types_path(index)).type
            == fs.FileType.NotFound
        ):
            self._write(self._types_path(index), json.dumps(dict(field_types)))

    def field_types(self, index: str) -> dict[str, str]:
        with self.storage.open_input_stream(self._types_path(index)) as stream:
            return json.loads(stream.read())

    def put(self, index: str, documents: Sequence[tuple[str, str]]) -> list[str | None]:
        date_fields = [
            name
            for name, field_type in self.field_types(index).items()
            if field_type == "date"
        ]
        errors = [
            _get_rejection_reason(json.loads(document), date_fields)
            for _, document in documents
        ]
        written_ns = time.time_ns()
        lines = [
            f'{{"key":{json.dumps(key)},"written":{written_ns},"document":{document}}}\n'
            for (key, document), error in zip(documents, errors)
            if error is None
        ]
        if lines:
            self._write(
                f"{self.folder}/{index}/{uuid.uuid4().hex}.json", "".join(lines)
            )
        return errors

    def documents(self, spark: SparkSession, index: str) -> DataFrame:
        """Return the latest version of each document in the index, with its ``key``."""
        fields = ", ".join(
            f"{name} {'double' if field_type == 'float' else 'string'}"
            for name, field_type in self.field_types(index).items()
        )
        schema = f"key string, written bigint, document struct<{fields}>"
        lines = spark.read.schema(schema).json(f"{self.root}/{index}")
        return latest_per_key(lines, ["key"], ["written"]).select("key", "document.*")

    def _types_path(self, index: str) -> str:
        return f"{self.folder}/{index}/_field_types.json"

    def _write(self, path: str, text: str) -> None:
        staging_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        with self.storage.open_output_stream(staging_path) as stream:
            stream.write(text.encode())
        self.storage.move(staging_path, path)


def connector(spark: SparkSession, location: str) -> Callable[[], IndexClient]:
    """Return a client factory: Elasticsearch for an HTTP(S) URL, otherwise a ``FolderIndex``."""
    if location.startswith(("http://", "https://")):
        return partial(ElasticsearchClient, location)
    return partial(FolderIndex, files.qualify_path(spark, location))


def _get_rejection_reason(document: dict, date_fields: Sequence[str]) -> str | None:
    for name in date_fields:
        value = document.get(name)
        if value is not None and not _is_date(value):
            return f"{name} is not a date: {value!r}"
    return None


def _is_date(text: str) -> bool:
    try:
        return bool(_TIME_STRING.match(text) and datetime.fromisoformat(text))
    except ValueError:
        return False
