"""Column expressions for fuzzy word matching. A character is a Unicode code point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_repeat,
    flatten,
    get,
    least,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    substring,
    transform,
    when,
)


def default_max_edits(word: Column) -> Column:
    """Return the maximum edit distance: 0 for up to 2 characters, 1 for up to 5, otherwise 2."""
    return when(length(word) <= 2, 0).when(length(word) <= 5, 1).otherwise(2)


def deletion_variants(word: Column, max_edits: Column) -> Column:
    """Return the word and every variant formed by deleting up to ``max_edits`` characters.

    Two words within that edit distance share at least one variant (Mor and Fraenkel, 1982).
    """

    def expand_deletions(variant: Column) -> Column:
        positions = sequence(lit(1), length(variant) + 1)
        return transform(positions, lambda pos: overlay(variant, lit(""), pos, 1))

    return aggregate(
        array_repeat(lit(0), max_edits),
        array(word).cast("array<string>"),
        lambda variants, _: array_distinct(
            flatten(transform(variants, expand_deletions))
        ),
    )


def osa_distance(a: Column, b: Column) -> Column:
    """Compute the optimal string alignment (OSA) distance between two words.

    This is the minimum number of insertions, deletions, substitutions and adjacent
    transpositions, where a transposed pair cannot be edited again. Spark's built-in
    ``levenshtein`` counts a transposition as two edits, but is much faster.
    """
    col_indices = F.slice(sequence(lit(0), length(b)), 2, length(b))
    row_indices = F.slice(sequence(lit(0), length(a)), 2, length(a))

    def advance_rows(last_rows: Column, i: Column) -> Column:
        prev_row = get(last_rows, 0)
        prev_prev_row = get(last_rows, 1)

        def append_cell(row: Column, j: Column) -> Column:
            is_substitution = substring(a, i, 1) != substring(b, j, 1)
            is_transposition = substring(a, i - 1, 2) == reverse(substring(b, j - 1, 2))
            cost = least(
                get(row, j - 1) + 1,
                get(prev_row, j) + 1,
                get(prev_row, j - 1) + is_substitution.cast("int"),
                when(is_transposition, get(prev_prev_row, j - 2) + 1),
            )
            return array_append(row, cost)

        return array(
            aggregate(col_indices, array(i).cast("array<int>"), append_cell), prev_row
        )

    initial_rows = array(sequence(lit(0), length(b))).cast("array<array<int>>")
    return aggregate(
        row_indices, initial_rows, advance_rows, lambda acc: get(acc[0], length(b))
    )
