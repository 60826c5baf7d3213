"""Erase expired results and all messages by given authors from a table and its term index."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tonewatch.jobs.term_index import TermIndex
from tonewatch.operators.relational import broadcast_if_small
from tonewatch.sources.batch_table import BatchTable
from tonewatch.workspace import materialized

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureReport:
    """Row counts, plus any ``left_over`` folders that must be deleted to complete the erasure."""

    erased: int
    kept: int
    left_over: list[str]


def erase_results(
    results: BatchTable,
    index: TermIndex | None,
    cutoff: datetime | None = None,
    authors: Sequence[str] = (),
    key: str = "doc_no",
) -> ErasureReport:
    """Erase rows timestamped before ``cutoff`` and all copies of messages by ``authors``.

    ``key`` is the unique key column and corresponds to ``doc_no`` in the optional ``index``. The
    index is rewritten before the table, so a retry after an interruption finds the same rows.
    Replaying a load does not restore erased rows. Obsolete folders written by this run are
    deleted; the library never deletes other folders and lists them in the report instead.
    """
    keys_to_erase = rows_to_erase(results.read(), cutoff, authors).select(key)
    with materialized(keys_to_erase, "erased") as keys_to_erase:
        erased_count = keys_to_erase.count()
        if erased_count and index:
            index.remove(keys_to_erase.toDF("doc_no"))
        if erased_count:
            keys = broadcast_if_small(keys_to_erase, erased_count)
            results.replace(results.read().join(keys, key, "left_anti"))
    remaining_folders = results.purge() + (index.purge() if index else [])
    report = ErasureReport(erased_count, results.read().count(), remaining_folders)
    logger.info("Erased %d rows and kept %d", report.erased, report.kept)
    return report


def rows_to_erase(
    df: DataFrame, cutoff: datetime | None, authors: Sequence[str]
) -> DataFrame:
    """Return rows timestamped before ``cutoff`` and all copies of messages by ``authors``.

    Null timestamps never expire. Duplicates are matched by id, since their author may be missing.
    """
    matches_author = col("user_id").isin(list(authors))
    message_ids = (
        df.filter(matches_author).select("id", lit(True).alias("theirs")).distinct()
    )
    is_expired = col("timestamp") < lit(cutoff).cast("timestamp")
    return df.join(message_ids, "id", "left").filter(
        is_expired | matches_author | col("theirs")
    )
