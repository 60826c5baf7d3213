"""Tests for line- and passage-level deduplication."""

import random
from collections import Counter

import pytest

from tests.llm.corpus import docs, generate_text, with_conflicting_columns, words
from tests.support import rows
from tonewatch.llm import repeats
from tonewatch.llm.repeats import remove_repeats, find_repeated_spans


def deduplicated_texts(df, **options) -> list:
    return [text for _, text in rows(remove_repeats(df, **options), "doc_id", "text")]


def test_line_deduplication_matches_sequential_reference(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_BLOCK_UNITS", 7)
    rng = random.Random(1)
    lines = [f"Line {number}, said  once" for number in range(40)]
    corpus = [
        [
            rng.choice([line, line.upper()])
            for line in rng.choices(lines, k=rng.randint(1, 6))
        ]
        for _ in range(30)
    ]
    seen, expected = set(), []
    for document in corpus:
        unique = [
            line
            for line in document
            if not (line.lower() in seen or seen.add(line.lower()))
        ]
        expected.append("\n".join(unique))
    df = docs(spark, *map("\n".join, corpus)).repartition(3)
    assert deduplicated_texts(df, min_words=1, inside_lines=False) == expected


def test_keeps_only_first_occurrence_of_inline_passage(spark):
    passage = generate_text(0, 60)
    texts = [
        f"{generate_text(n, 9)} {passage} {generate_text(-n - 9, 12)}\n{generate_text(n + 20, 30)}"
        for n in (1, 2, 3)
    ]
    clean = f"{generate_text(7, 200)}\nAll rights reserved."
    first, second, third, *others = deduplicated_texts(
        docs(spark, *texts, clean, "All rights reserved.")
    )
    assert first == texts[0] and others == [clean, "All rights reserved."]
    assert second == texts[1].replace(f"{passage} ", "")
    assert third == texts[2].replace(f"{passage} ", "")


def test_removes_duplicate_passages_regardless_of_punctuation_density(spark):
    rng, texts, duplicates = random.Random(2), [], []
    for case in range(60):
        comma_rate = rng.choice([0, 0, 0.02, 0.05, 0.2])
        passage = [
            f"p{case}w{i}" + "," * (rng.random() < comma_rate)
            for i in range(rng.randint(60, 150))
        ]
        contexts = [[words(rng, rng.randint(0, 50)) for _ in "ab"] for _ in "ab"]
        texts += [" ".join([*before, *passage, *after]) for before, after in contexts]
        duplicates.append((passage, *contexts[1]))

    actual = deduplicated_texts(docs(spark, *texts))
    assert actual[::2] == texts[::2]
    for text, (passage, before, after) in zip(actual[1::2], duplicates):
        assert text.split() == before + after


def test_fully_removes_duplicate_passages_of_39_to_59_words(spark):
    rng, texts, expected = random.Random(3), [], []
    for length in range(39, 60):
        for comma_positions in [(), (16, 34), rng.sample(range(length), 5)]:
            passage = [
                f"p{len(texts)}w{i}" + "," * (i in comma_positions)
                for i in range(length)
            ]
            for copy in range(2):
                before = [f"b{len(texts)}w{i}" for i in range(rng.randint(0, 30))]
                after = [f"a{len(texts)}w{i}" for i in range(rng.choice([1, 2, 3, 30]))]
                texts.append(f"{' '.join(before + passage + after)}.")
                expected.append(f"{' '.join(before + after)}." if copy else texts[-1])
    assert deduplicated_texts(docs(spark, *texts).repartition(3)) == expected


def test_fully_removes_passage_whose_parts_first_appear_in_other_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "_BLOCK_UNITS", 7)
    passage = [f"w{i}" + "," * (i % 9 == 8) for i in range(55)]
    parts = [" ".join(passage[i : i + 20]) for i in (9, 18, 27)]
    texts = [f"before{n} {' '.join(passage)} after{n}" for n in range(3)]
    actual = deduplicated_texts(docs(spark, *parts, *texts).repartition(2))
    assert actual[:3] == parts and actual[4:] == ["before1 after1", "before2 after2"]


def test_removes_short_lines_only_when_frequent(spark):
    # Synthetic boilerplate notices, one without spaces, interleaved with each document's content.
    notices = [
        "This work is shared under the usual terms.",
        "Read more",
        "本站内容未经许可不得转载" * 3,
    ]
    bodies = [
        [f"word{n}", generate_text(n, 8), "Yes." if n % 10 == 0 else f"No{n}."]
        for n in range(40)
    ]
    texts = [
        "\n".join(line for pair in zip(lines, notices) for line in pair)
        for lines in bodies
    ]
    duplicate_row = {"doc_id": 50, "text": "Thanks a lot.\nSee you."}
    null_id_row = {"doc_id": None, "text": "Hello\nREAD  more"}
    actual = deduplicated_texts(
        docs(
            spark, *texts, *[duplicate_row] * 20, duplicate_row["text"], null_id_row
        ).repartition(3)
    )
    assert actual == [
        "Hello",
        texts[0],
        *map("\n".join, bodies[1:]),
        *[duplicate_row["text"]] * 21,
    ]


@pytest.mark.parametrize("others", [200, 20_000])
def test_short_line_removal_is_independent_of_corpus_size(spark, others):
    filler = "\n".join(f"line {number}" for number in range(others))
    texts = [f"own{n}\nRead more" + "\nThank you" * (n > 0) for n in range(10)]
    expected = [
        texts[0],
        *[text.replace("\nRead more", "") for text in texts[1:]],
        filler,
    ]
    assert deduplicated_texts(docs(spark, *texts, filler)) == expected


def test_default_settings_match_sequential_ngram_and_line_reference(spark):
    rng = random.Random(7)
    passages = [generate_text(100 + n, rng.randint(39, 90)) for n in range(6)]
    lines = [
        generate_text(200 + n, length) for n, length in enumerate([1, 2, 8, 19, 20, 30])
    ]

    def generate_line() -> str:
        parts = [f"u{rng.getrandbits(40)}" for _ in range(rng.randint(2, 30))]
        parts.insert(1, rng.choice(["", "", *passages]))
        return rng.choices([" ".join(parts), *lines], [20, 1, 4, 1, 4, 1, 1])[0]

    texts = [
        "\n".join(f"{generate_line()}\nend{n}x{i}" for i in range(3)) for n in range(50)
    ]
    line_counts = Counter(line for text in texts for line in text.split("\n"))
    seen, expected = set(), []
    for text in texts:
        tokens, removed_indices, start = text.split(), set(), 0
        units = [(i, i + 20) for i in range(len(tokens) - 19)]
        for line in text.split("\n"):
            end = start + len(line.split())
            units += [(start, end)] * (line_counts[line] >= 10 and end - start < 20)
            start = end
        for start, end in units:
            removed_indices.update(
                range(start, end) if tuple(tokens[start:end]) in seen else ()
            )
            seen.add(tuple(tokens[start:end]))
        expected.append(
            [token for i, token in enumerate(tokens) if i not in removed_indices]
        )
    assert [
        text.split() for text in deduplicated_texts(docs(spark, *texts).repartition(3))
    ] == expected


def test_single_repeated_word_yields_few_units():
    units = repeats._hash_units(
        "la " * 10_000, repeats._UNIT_DELIMITERS["line"], 20, True
    )
    assert len(list(units)) < 10_000 / 19


def test_spans_are_offsets_into_the_original_text(spark):
    line = generate_text(1, 24)
    text = f"😊 é\n{line.upper()}\nkept. {line}\n\nend"
    [_, (_, deduplicated, spans)] = rows(
        remove_repeats(docs(spark, line, text)), "doc_id", "text", "removed_spans"
    )
    assert deduplicated == "😊 é\nkept.\n\nend"
    assert [text[span["start"] : span["end"]] for span in spans] == [
        f"{line.upper()}\n",
        f" {line}",
    ]


def test_deduplicates_by_paragraph(spark):
    df = docs(spark, "a\nb\n\nc", "a\n\nA b\n\nd")
    assert (
        deduplicated_texts(df, unit="paragraph", min_words=1, inside_lines=False)[1]
        == "a\n\nd"
    )


def test_handles_edge_case_rows(spark):
    line = generate_text(1, 30)
    long_text = generate_text(2, 60_000)
    df = docs(
        spark,
        None,
        "",
        line,
        {"doc_id": 3, "text": line},
        {"doc_id": None, "text": line},
        f"{long_text}\n{long_text}",
        {"doc_id": 6, "text": "same id, other text"},
    )
    result_df = remove_repeats(with_conflicting_columns(df, "removed_spans", "start"))
    assert rows(result_df, "doc_id", "text") == [
        (None, ""),
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (6, long_text),
        (6, "same id, other text"),
    ]
    assert set(rows(result_df, "key", "row", "spans", "start", "`a.b`")) == {
        ("mine",) * 5
    }
    assert rows(remove_repeats(docs(spark))) == []


def test_line_in_every_document_does_not_skew_partitions(spark):
    df = docs(spark, *[generate_text(1, 24)] * 400).repartition(2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        by_partition = (
            find_repeated_spans(df)
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
        )
        partition_sizes = [count for _, count in rows(by_partition.count())]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * min(partition_sizes)
