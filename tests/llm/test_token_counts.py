"""Token counts equal those of the tokenizers' own libraries."""

import base64
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import docs, generate_text, with_conflicting_columns
from tests.support import get_data_dir, rows
from tonewatch.llm import queries, units
from tonewatch.llm.pre_tokens import load_counter, resolve_tokenizer_path
from tonewatch.llm.rank_files import RankCounter
from tonewatch.llm.token_counts import count_tokens, piece_vocabulary

# Synthetic fragments that tokenizers treat specially.
FRAGMENTS = [
    *" \n\r\t\0▁.,;'\"(){}*/é́ßİ電池の😀  �07",
    *("  ", " " * 17, "the", "The", "ing", "n't", "\r\n", "</s>", "<unk>", "<0x41>"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|STARTOFTEXT|>"),
]

# The pre-tokenization regex that the BPE rank files were trained with.
RANK_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def load_reference_tokenizer(name: str):
    path = str(Path(os.environ["TOKENIZER_DIR"]) / name)
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return path, lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return path, lambda text: len(processor.encode(text))


def expected_token_counts(
    texts: list[tuple], count_fn, limit: int = 4096
) -> list[tuple]:
    counts = [
        (doc_id, len((text or "").encode()), count_fn(text or ""))
        for doc_id, text in texts
    ]
    return [(*row, row[2] > limit) for row in counts]


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_pre_token_piece_counts_sum_to_text_token_count(name):
    path, count_fn = load_reference_tokenizer(name)
    counter = load_counter(path)
    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30
    ).map("".join)

    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    @given(st.lists(text_strategy, min_size=1, max_size=4))
    def assert_counts_match(texts):
        pre_tokenized = counter.pre_tokens(pa.array(texts)).to_pylist()
        assert [sum(map(counter.pieces, row)) for row in pre_tokenized] == list(
            map(count_fn, texts)
        )

    assert_counts_match()


def test_query_matches_reference_tokenizer_on_full_documents(spark):
    data_dir = get_data_dir("sf0.01")
    texts = rows(queries.read(spark, data_dir, "documents"), "doc_id", "text")
    result_df = queries.document_token_counts(spark, data_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    actual = rows(result_df)
    assert actual == expected_token_counts(
        texts, load_reference_tokenizer("piece_bpe_32k.model")[1]
    )
    assert {over_limit for *_, over_limit in actual} == {True, False}


@pytest.mark.parametrize(
    "name, common",
    [
        ("piece_bpe_32k.model", 0),
        ("piece_bpe_32k.model", 20),
        ("byte_bpe_50k.json", 10_000),
    ],
)
def test_counts_are_independent_of_broadcast_vocabulary_size(spark, name, common):
    rng = random.Random(1)
    suffixes = ["".join(rng.choices(FRAGMENTS, k=9)) for _ in range(60)]
    texts = [
        f"{generate_text(n % 9, 40)} {'ab' * 50} {suffix}"
        for n, suffix in enumerate(suffixes)
    ]
    path, count_fn = load_reference_tokenizer(name)
    counts_df = count_tokens(
        docs(spark, *texts).repartition(3), load_counter(path), 200, common
    )
    assert rows(counts_df) == expected_token_counts(
        list(enumerate(texts, start=1)), count_fn, limit=200
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_rank_file_counts_match_tiktoken(spark, name):
    path = Path(os.environ["TOKENIZER_DIR"]) / name
    rng = random.Random(4)
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
    encoding = tiktoken.Encoding(
        name, pat_str=RANK_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    fragments = [*FRAGMENTS, *"\x1c\x1f\x85 ﻿"]
    texts = [
        None,
        "",
        generate_text(1, 5000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
    ]
    counts_df = count_tokens(
        docs(spark, *texts).coalesce(2), RankCounter(str(path), RANK_PATTERN)
    )
    texts_with_ids = list(enumerate(texts, start=1))
    assert rows(counts_df) == expected_token_counts(
        texts_with_ids, lambda text: len(encoding.encode_ordinary(text))
    )


def test_vocabulary_has_one_row_per_distinct_pre_token(spark):
    df = docs(spark, "the cat, the hat", "the tokenizers", None).repartition(2)
    assert rows(piece_vocabulary(df, load_counter())) == [
        (" cat", 1, 1),
        (" hat", 1, 1),
        (" the", 2, 1),
        (" tokenizers", 1, 2),
        (",", 1, 1),
    ]


def test_counts_edge_case_rows_independently(spark):
    long_text = generate_text(1, 60_000) + "a" * 100_000
    texts = [
        (None, "a"),
        (None, "b c"),
        (1, None),
        (2, ""),
        (3, " "),
        *[(4, "a")] * 2,
        (5, long_text),
    ]
    df = docs(spark, *[{"doc_id": doc_id, "text": text} for doc_id, text in texts])
    counts_df = count_tokens(
        with_conflicting_columns(df, "pre_token", "n_tokens", "rare"), load_counter(), 1
    )
    assert rows(counts_df) == expected_token_counts(
        texts, load_reference_tokenizer("piece_bpe_32k.model")[1], limit=1
    )


def test_handles_empty_input_and_null_text(spark):
    assert rows(count_tokens(docs(spark), load_counter())) == []
    assert rows(count_tokens(docs(spark, None), load_counter())) == [(1, 0, 0, False)]


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path()


def test_text_blocks_are_bounded_and_preserve_all_rows():
    texts = ["x" * size for size in (0, 500, 10, 3000, 0, 0, 900, 900, 1)]
    full_batch = pa.record_batch({"text": texts})
    batches = [full_batch[:2], full_batch[:0], full_batch[2:]]
    blocks = [
        block["text"].to_pylist()
        for block in units.iter_text_blocks(iter(batches), 1000)
    ]
    assert sum(blocks, []) == texts
    assert [len(block) for block in blocks] == [4, 3, 2]
