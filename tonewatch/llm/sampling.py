"""Bounded, class-balanced sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, isnotnull, lit, xxhash64

from tonewatch.operators.relational import collect_if_small, top_per_group


def balanced_sample(
    labelled: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, dict]:
    """Return at most ``max_rows`` rows, with an equal quota per ``label``, and the label counts.

    Sampling uses a hash of ``key``, so it is deterministic, and keys are deduplicated within each
    label. Rows with a null label are dropped. The counts cover the whole input. Raises
    ``ValueError`` if there are more labels than ``max_rows``.
    """
    labelled = labelled.filter(isnotnull("label"))
    count_rows = collect_if_small(labelled.groupBy("label").count(), max_rows)
    if count_rows is None:
        raise ValueError(
            f"A sample of {max_rows} rows cannot hold a row of every label."
        )
    counts = dict(sorted(map(tuple, count_rows)))
    if not counts:
        return labelled, counts

    # Pre-filter by hash so that little more than the quota is ranked, even for a majority class.
    quota = max_rows // len(counts)
    sample_hash = xxhash64(key, lit("sample"))
    fractions = [
        (label, (1.1 * quota + 100) / count) for label, count in counts.items()
    ]
    fraction = create_map(*[lit(value) for pair in fractions for value in pair])[
        col("label")
    ]
    sampled = labelled.filter(sample_hash / 2.0**64 + 0.5 <= fraction).dropDuplicates(
        ["label", key]
    )
    return top_per_group(sampled, ["label"], [sample_hash], quota).drop("rank"), counts
