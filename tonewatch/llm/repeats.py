"""Hash-based deduplication of repeated lines and passages.

Every unit of text is normalised and hashed, and the digests are grouped across the whole corpus.
The first occurrence of each is kept, and the others are removed by their original offsets.

Units are lines or paragraphs. Line hashes miss passages pasted into the middle of a line, so
selected word n-grams are units as well. These anchors are content-defined, so that two documents
select the same ones (winnowing; Schleimer et al., 2003), and each is hashed a second time with its
surrounding context. If the contexts also match, the whole range is a duplicate. If they differ, a
passage ends nearby, and a second pass hashes every n-gram there to find the exact boundary.

Short lines recur by chance, so they are removed only if they reach a minimum occurrence count.

The texts are shuffled once, into a bucketed table. Later shuffles carry only digests and spans.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    dense_rank,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftleft,
    struct,
    when,
)

from tonewatch.functions.text import WHITE_SPACE
from tonewatch.llm.columns import (
    key_documents,
    sanitize_utf8,
    make_arrow_udf,
    with_struct_fields,
)
from tonewatch.operators.relational import get_shuffle_partitions
from tonewatch.workspace import materialize, materialize_bucketed

_UNIT_DELIMITERS = {
    "line": re.compile(r"\n\s*"),
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
}
_CLAUSE_DELIMITERS = ".!?;:,"
_IS_SPACE = np.array(
    [chr(code) in WHITE_SPACE for code in range(ord(max(WHITE_SPACE)) + 2)]
)

_OCCURRENCE_SCHEMA = (
    "high long, low long, doc_id long, variant long, start int, end int, "
    "beaten boolean, varied boolean, leads boolean"
)
_BLOCK_UNITS = 200_000
_HASH_MULTIPLIERS = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SHORT_UNITS_SCHEMA = "array<struct<digest: binary, start: int, end: int>>"

# Number of salt values, which caps how many tasks share the occurrences of one short line.
_LANES = 1 << 12

Span = tuple[int, int]


def find_repeated_spans(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 20,
    inside_lines: bool = True,
    min_occurrences: int = 10,
) -> DataFrame:
    """Return the ``doc_id``, ``start`` and ``end`` of every occurrence after the first.

    ``variant`` distinguishes texts that share an id. Spans may overlap. See ``remove_repeats``.
    """
    return _find_spans(
        _bucket_documents(docs), unit, min_words, inside_lines, min_occurrences
    )


def remove_repeats(
    docs: DataFrame,
    unit: str = "line",
    min_words: int = 20,
    inside_lines: bool = True,
    min_occurrences: int = 10,
) -> DataFrame:
    """Remove repeated content from ``text`` and record the removed ranges in ``removed_spans``.

    ``unit`` is ``line`` or ``paragraph``. Matching ignores case and whitespace differences. Units
    of at least ``min_words`` words are always deduplicated; with 1, that covers every line.
    Shorter units are deduplicated if they occur at least ``min_occurrences`` times in the corpus.

    ``inside_lines`` also detects passages that begin or end within a line. Detection is guaranteed
    for at least twice ``min_words`` words regardless of punctuation, and for ``min_words`` words
    that follow a punctuation mark. A detected passage is removed from its first word to its last,
    so consecutive repetitions of a phrase collapse to a single copy.

    The first occurrence in the document with the smallest ``doc_id`` (nulls last) is kept. Spans
    are sorted, disjoint, half-open ranges of code points in the original text.
    Every row is returned: a text without repeats, including a null or empty one, is unchanged and
    has no spans, and a fully duplicated text becomes empty. Rows with the same id and text count as
    one document and get the same result. Very long texts are read in full, and their units are
    ranked in blocks. Other columns are preserved, except that an existing ``removed_spans`` is
    overwritten. Empty input produces empty output.
    """
    bucketed_docs = _bucket_documents(docs)
    spans = _find_spans(bucketed_docs, unit, min_words, inside_lines, min_occurrences)
    joined = _join_collected_matches(
        bucketed_docs, spans, _pack_span(), "spans", "left"
    )
    udf_input = when(
        isnotnull("spans"), struct(sanitize_utf8("row.text").alias("text"), "spans")
    )
    udf_result = make_arrow_udf(
        docs.sparkSession, _cut, f"text string, removed_spans {_SPANS_SCHEMA}"
    )(udf_input)
    edited = with_struct_fields(joined, udf_result, ["text", "removed_spans"])
    row = (
        col("row")
        .withField("text", coalesce("text", "row.text"))
        .withField("removed_spans", col("removed_spans"))
    )
    return edited.select(row.alias("row")).select("row.*")


def _bucket_documents(docs: DataFrame) -> DataFrame:
    """Materialize each ``row`` with its ``doc_id`` and a ``variant``, bucketed by ``home``.

    Every unit references its document, so ``variant`` is a compact surrogate key: the 32-bit hash
    ``home``, followed by the document's dense rank within that hash. Only rows with the same id
    and text share a variant.
    """
    spark = docs.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(get_shuffle_partitions(docs), max_buckets)
    partitioned = (
        key_documents(docs)
        .withColumn("home", F.hash("key"))
        .repartition(num_buckets, "home")
    )
    rank = dense_rank().over(Window.partitionBy("home").orderBy("key"))
    variant = shiftleft(col("home").cast("long"), 32) + rank
    with_variants = partitioned.select(
        "home", "key.doc_id", variant.alias("variant"), "row"
    )
    with _shuffle_cleanup_enabled(spark):
        return materialize_bucketed(with_variants, "home", num_buckets, "documents")


def _find_spans(
    bucketed_docs: DataFrame,
    unit: str,
    min_words: int,
    inside_lines: bool,
    min_occurrences: int,
) -> DataFrame:
    unit_end = _UNIT_DELIMITERS[unit]
    size = max(min_words, 1)
    doc_columns = "doc_id", "variant", sanitize_utf8("row.text").alias("text")
    texts = bucketed_docs.filter(isnotnull("row.text")).select(*doc_columns)
    extract_units = partial(
        _hash_units, unit_end=unit_end, size=size, inside_lines=inside_lines
    )
    marks = _mark_candidate_ranges(_extract_occurrences(texts, extract_units))
    if size > 1:
        marks = marks.unionByName(
            _mark_boilerplate_ranges(texts, unit_end, size, min_occurrences)
        )

    packed_mark = when(col("sure"), _pack_span()).otherwise(-_pack_span())
    marked_docs = _join_collected_matches(
        bucketed_docs, marks, packed_mark, "marks", "inner"
    )
    occurrences = _extract_occurrences(
        marked_docs.select(*doc_columns, "marks"),
        partial(_extract_marked_units, size=size),
    )
    digest_window = Window.partitionBy("high", "low", "scatter").orderBy(
        *_occurrence_order()
    )
    return (
        occurrences.select(
            "high",
            "low",
            "doc_id",
            "variant",
            "start",
            "end",
            _skew_salt(col("beaten")),
        )
        .withColumn("place", dense_rank().over(digest_window))
        .filter("place > 1 OR scatter IS NOT NULL")
        .select("doc_id", "variant", "start", "end")
    )


def _join_collected_matches(
    bucketed_docs: DataFrame, found: DataFrame, item: Column, name: str, how: str
) -> DataFrame:
    """Collect the distinct ``item`` values in ``found`` per document and join them as ``name``."""
    matches = found.groupBy(col("variant").alias("owner")).agg(
        collect_set(item).alias(name)
    )
    with _shuffle_cleanup_enabled(bucketed_docs.sparkSession):
        matches = materialize(matches, f"repeat-{name}")
    # Compare variants with XOR: a second equi-join key would make Spark reshuffle the buckets.
    join_condition = expr("home = int(shiftright(owner, 32)) AND variant ^ owner = 0")
    return bucketed_docs.join(matches, join_condition, how)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, so a materialized pass frees disk for the next.

    The setting is session-wide. Other queries that finish in the meantime also lose their shuffle
    files, and recompute them if they are rerun.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _pack_span() -> Column:
    """Pack ``start`` and ``end`` into a positive long, far cheaper to group and pass to Python."""
    return shiftleft(col("start").cast("long"), 32) + col("end")


def _occurrence_order() -> list[Column]:
    return [asc_nulls_last("doc_id"), asc("variant"), asc("start")]


def _skew_salt(is_resolved: Column) -> Column:
    """Salt rows already resolved within their block, so very common lines do not cause skew."""
    return when(is_resolved, F.hash("doc_id", "variant", "start")).alias("scatter")


def _mark_candidate_ranges(found: DataFrame) -> DataFrame:
    """Return word ranges that are confirmed duplicates (``sure``) or in which one may end.

    The latter surround an anchor that appears in several contexts. All of its occurrences are
    included, even the first, since a later occurrence's longest match need not be with the first.
    """
    anchor_window = Window.partitionBy("high", "scatter").orderBy(*_occurrence_order())
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context_differs = F.max("varied").over(unbounded_window) | (
        F.min("low").over(unbounded_window) != F.max("low").over(unbounded_window)
    )
    is_repeat = dense_rank().over(anchor_window) > 1
    is_confirmed = (
        when(col("beaten"), True).when(context_differs, False).when(is_repeat, True)
    )
    return (
        found.select("*", _skew_salt(~col("leads")))
        .select("doc_id", "variant", "start", "end", is_confirmed.alias("sure"))
        .filter(isnotnull("sure"))
    )


def _mark_boilerplate_ranges(
    texts: DataFrame, unit_end: re.Pattern, size: int, min_occurrences: int
) -> DataFrame:
    """Mark later copies of short units seen at least ``min_occurrences`` times as ``sure``."""
    hash_text = partial(_hash_short_units, unit_end=unit_end, size=size)
    short_units = make_arrow_udf(texts.sparkSession, hash_text, _SHORT_UNITS_SCHEMA)(
        "text"
    )
    units = texts.select("doc_id", "variant", inline(short_units)).distinct()
    salt = pmod(F.hash("variant", "start"), lit(_LANES))
    units = materialize(units.withColumn("lane", salt), "short-units")
    sort_key = struct(isnull("doc_id").alias("last"), "doc_id", "variant", "start")
    frequent_units = (
        units.groupBy("digest")
        .agg(count("*"), F.min(sort_key), collect_set("lane"))
        .toDF("digest", "occurrences", "first", "lanes")
        .filter(col("occurrences") >= min_occurrences)
        .select("digest", "first", explode("lanes").alias("lane"))
    )
    return (
        units.join(frequent_units, ["digest", "lane"])
        .filter(sort_key != col("first"))
        .select("doc_id", "variant", "start", "end", lit(True).alias("sure"))
    )


def _extract_occurrences(
    texts: DataFrame, extract_units: Callable[..., np.ndarray]
) -> DataFrame:
    """Extract each row's units and rank them within blocks.

    ``extract_units`` receives the values of the columns after ``doc_id`` and ``variant``.
    """

    def iter_blocks(
        batch: pa.RecordBatch, first_row: int, found: list
    ) -> Iterator[pa.RecordBatch]:
        row_indices = np.repeat(
            np.arange(first_row, first_row + len(found)), list(map(len, found))
        )
        units = np.concatenate(found)
        for offset in range(0, len(row_indices), _BLOCK_UNITS):
            yield _flag_block_duplicates(
                batch,
                row_indices[offset : offset + _BLOCK_UNITS],
                units[offset : offset + _BLOCK_UNITS],
            )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, unit_count = [], 0
            for end, values in enumerate(zip(*batch.columns[2:]), start=1):
                buffer.append(extract_units(*[value.as_py() for value in values]))
                unit_count += len(buffer[-1])
                if unit_count >= _BLOCK_UNITS or end == len(batch):
                    yield from iter_blocks(batch, end - len(buffer), buffer)
                    buffer, unit_count = [], 0

    return texts.mapInArrow(process_batches, _OCCURRENCE_SCHEMA)


def _split_units(
    casefolded: str, unit_end: re.Pattern
) -> Iterator[tuple[list[str], int, int]]:
    """Yield the words of each line or paragraph, with its start and end word index in the text."""
    start = 0
    for part in unit_end.split(casefolded):
        if words := part.split():
            yield words, start, start + len(words)
            start += len(words)


def _hash_short_units(
    text: str, unit_end: re.Pattern, size: int
) -> list[tuple[bytes, int, int]]:
    """Return the digest and word range of each unit with fewer than ``size`` words."""
    return [
        (xxhash.xxh3_128_digest(" ".join(words)), start, end)
        for words, start, end in _split_units(text.casefold(), unit_end)
        if len(words) < size
    ]


def _hash_units(
    text: str, unit_end: re.Pattern, size: int, inside_lines: bool
) -> np.ndarray:
    """Hash each unit of at least ``size`` words and return the digests with their word ranges.

    Anchors are hashed both alone and with their context, and their range covers that context.
    Every n-gram of a shared passage lies within ``size - 1`` words of an anchor in both copies.
    """
    casefolded = text.casefold()
    words = []
    full_units = []
    for unit_words, start, end in _split_units(casefolded, unit_end):
        words += unit_words
        if len(unit_words) >= size:
            full_units.append(
                (
                    *divmod(xxhash.xxh3_128_intdigest(" ".join(unit_words)), 2**64),
                    start,
                    end,
                    0,
                )
            )
    if not inside_lines or len(words) < size:
        return _build_unit_table(full_units)
    hash_range = _make_rolling_hasher(_hash_words(words), _HASH_MULTIPLIERS[0])
    ngram_hashes = hash_range(slice(None, -size), slice(size, None))
    anchors = np.array(_select_anchors(casefolded, words, ngram_hashes, size))
    start = np.maximum(anchors - size + 1, 0)
    end = np.minimum(anchors + 2 * size - 1, len(words))
    return _build_unit_table(
        full_units, ngram_hashes[anchors], hash_range(start, end), start, end
    )


def _select_anchors(
    text: str, words: list[str], ngram_hashes: np.ndarray, size: int
) -> list[int]:
    """Return the positions of the ``size``-word n-grams selected as anchors.

    Any ``size`` consecutive n-grams include one selected by their content alone: one following a
    punctuation mark, or else the one with the minimum hash. The boundaries of lines and long
    clauses are added to catch shorter passages.
    """
    clause_starts = [
        0,
        *[pos for pos, word in enumerate(words, 1) if word[-1] in _CLAUSE_DELIMITERS],
    ]
    boundaries = sorted(
        {*clause_starts, *accumulate(len(line.split()) for line in text.split("\n"))}
    )
    anchors = {
        *boundaries,
        *[end - size for start, end in pairwise(boundaries) if end - start > size],
    }
    for start, end in pairwise([*clause_starts, len(words)]):
        if end - start >= size:
            anchors.update(
                start + pos
                for pos in _window_min_positions(ngram_hashes[start:end].tolist(), size)
            )
    return [pos for pos in anchors if pos < len(ngram_hashes)]


def _extract_marked_units(text: str, marks: list[int], size: int) -> np.ndarray:
    """Return confirmed duplicates and all n-grams of unconfirmed ranges, with trailing whitespace.

    ``marks`` holds packed word ranges: positive if confirmed, negated otherwise.
    """
    offsets, marks = _word_offsets(text), np.array(marks)
    confirmed = [
        (0, 0, offsets[start], offsets[end], 1)
        for start, end in _merged(marks[marks > 0])
    ]
    candidates = _merged(-marks[marks < 0] - (size - 1))
    if not candidates:
        return _build_unit_table(confirmed)
    segments = [
        text[offsets[start] : offsets[end + size - 1]] for start, end in candidates
    ]
    hashes = _hash_words(" ".join(segments).casefold().split())
    positions = np.concatenate([np.arange(*bounds) for bounds in candidates])
    segment_ids = np.repeat(
        np.arange(len(candidates)), [end - start for start, end in candidates]
    )
    hash_indices = np.arange(len(positions)) + segment_ids * (size - 1)
    high, low = (
        _make_rolling_hasher(hashes, multiplier)(hash_indices, hash_indices + size)
        for multiplier in _HASH_MULTIPLIERS
    )
    return _build_unit_table(
        confirmed,
        high,
        low >> np.uint64(32),
        offsets[positions],
        offsets[positions + size],
    )


def _word_offsets(text: str) -> np.ndarray:
    """Return each word's start offset (always 0 for the first), followed by the text length."""
    is_space = _IS_SPACE.take(
        np.frombuffer(f" {text}".encode("utf-32-le"), np.uint32), mode="clip"
    )
    return np.concatenate(
        [[0], np.flatnonzero(is_space[:-1] > is_space[1:])[1:], [len(text)]]
    )


def _build_unit_table(rows: list[tuple], *columns: np.ndarray) -> np.ndarray:
    """Combine units given as rows and as columns into one array.

    Each output row holds two digests, a span, and a flag that is 1 for a confirmed duplicate.
    """
    table = np.zeros((len(rows) + (len(columns[0]) if columns else 0), 5), np.uint64)
    table[: len(rows)] = np.array(rows, np.uint64).reshape(-1, 5)
    for index, column in enumerate(columns):
        table[len(rows) :, index] = column
    return table


def _hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _make_rolling_hasher(
    hashes: np.ndarray, multiplier: int
) -> Callable[..., np.ndarray]:
    """Return a function that computes rolling hashes of word ranges from their starts and ends."""
    powers = np.full(len(hashes), multiplier, np.uint64).cumprod()
    inverses = np.full(len(hashes) + 1, pow(multiplier, -1, 2**64), np.uint64).cumprod()
    prefix_sums = np.append(np.uint64(0), (hashes * powers).cumsum())
    return lambda start, end: (prefix_sums[end] - prefix_sums[start]) * inverses[start]


def _window_min_positions(values: list[int], width: int) -> Iterator[int]:
    """Yield the index of a minimum per sliding window of ``width`` values; ties add no indices."""
    min_index = -1
    for end in range(width - 1, len(values)):
        if min_index <= end - width:
            min_index = min(range(end, end - width, -1), key=values.__getitem__)
            yield min_index
        elif values[end] < values[min_index]:
            min_index = end
            yield min_index


def _flag_block_duplicates(
    batch: pa.RecordBatch, row_indices: np.ndarray, units: np.ndarray
) -> pa.RecordBatch:
    """Return a block's occurrences with their duplicate flags.

    ``beaten`` marks an occurrence that is already confirmed or matches an earlier one in the block
    on both digests. Occurrences that share a ``high`` digest are ``varied`` if their ``low``
    digests differ, and ``leads`` marks one of them as the group's representative.
    """
    high, low, *span, confirmed = units.view(np.int64).T
    spans = np.array(span, np.int32).T
    doc_keys = batch.select(["doc_id", "variant"]).take(row_indices)
    sort_keys = [
        spans[:, 0],
        doc_keys["variant"].to_numpy(),
        doc_keys["doc_id"].fill_null(0).to_numpy(),
        doc_keys["doc_id"].is_null().to_numpy(zero_copy_only=False),
    ]
    order = np.argsort(high)
    same_high = high[order[1:]] == high[order[:-1]]
    order = order[np.append(same_high, False) | np.append(False, same_high)]
    order = order[np.lexsort([column[order] for column in (*sort_keys, low, high)])]

    def matches_previous(*columns: np.ndarray) -> np.ndarray:
        return np.all(
            [column[order[1:]] == column[order[:-1]] for column in columns], axis=0
        )

    is_repeat, is_anchor_repeat, is_duplicate_row = np.zeros(
        (3, len(row_indices)), bool
    )
    is_repeat[order[1:]] = matches_previous(high, low)
    is_anchor_repeat[order[1:]] = matches_previous(high)
    is_duplicate_row[order[1:]] = matches_previous(high, low, *sort_keys)
    context_differs = np.isin(high, high[is_anchor_repeat & ~is_repeat])
    block = pa.record_batch(
        [
            high,
            low,
            *doc_keys.columns,
            *spans.T,
            is_repeat | (confirmed > 0),
            context_differs,
            ~is_anchor_repeat,
        ],
        names=[
            "high",
            "low",
            "doc_id",
            "variant",
            "start",
            "end",
            "beaten",
            "varied",
            "leads",
        ],
    )
    return block.filter(~is_duplicate_row)


def _merged(packed: np.ndarray) -> list[list[int]]:
    """Unpack spans into sorted pairs, merging those that overlap or are adjacent."""
    merged = []
    for span in sorted(packed.tolist()):
        start, end = divmod(span, 1 << 32)
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _cut(work: dict | None) -> tuple[str | None, list[Span]]:
    """Remove spans from a text, keeping the whitespace on whichever side has more newlines."""
    if work is None:
        return None, []
    text, removed = work["text"], []
    for start, end in _merged(np.array(work["spans"])):
        leading_start = _skip_whitespace_backward(text, start)
        trailing_start = _skip_whitespace_backward(text, end)
        more_newlines_after = text.count("\n", trailing_start, end) > text.count(
            "\n", leading_start, start
        )
        if end == len(text):
            removed.append((leading_start, end))
        else:
            removed.append(
                (leading_start, trailing_start)
                if more_newlines_after and leading_start
                else (start, end)
            )
    boundaries = [0, *[offset for span in removed for offset in span], len(text)]
    return (
        "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        removed,
    )


def _skip_whitespace_backward(text: str, place: int) -> int:
    while place and text[place - 1].isspace():
        place -= 1
    return place
