"""Test token ids against the reference tokenizer, and packing against a linear scan of open sequences."""

import os
import pickle
import random
import subprocess
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyworks.llm import jobs, tokens
from tallyworks.llm.packing import (
    BestFit,
    assemble_sequences,
    cut_into_pieces,
    pack_documents,
    pack_pieces,
)
from tallyworks.llm.tokens import TextEncoder, default_tokenizer_file
from tests.llm.corpus import (
    create_documents_df,
    generate_edge_case_texts,
    with_conflicting_columns,
)
from tests.support import get_shared_data_dir

FRAGMENTS = [*"aZ9é.,' \n\t\r  \x1f\x00\U0001f600", "  ", "'s", "'ll", "<|endoftext|>"]


def load_reference_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return load_reference_tokenizer(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(default_tokenizer_file())


def expected_pieces(tokenizer: Tokenizer, texts: list[tuple]) -> list[tuple]:
    pieces = []
    for doc_id, text in texts:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *range(len(ids), 0, -1_024)[::-1]]
        for index, (start, stop) in enumerate(
            zip(boundaries, boundaries[1:], strict=False)
        ):
            pieces.append(
                (doc_id, index, start, stop - start, ids[start:stop].tobytes())
            )
    return pieces


def compute_sequence_lengths(rows: list) -> Counter:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 1_024
    return sequence_lengths


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))
    ] == expected


def test_cache_compaction_bounds_chunk_count_and_preserves_token_ids(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_CHUNKS", 3)
    encoder = TextEncoder(default_tokenizer_file())
    for index in [*range(20), 7]:
        text = f"w{index // 2} and w{index} and w{index + 1}"
        (ids,) = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoder._known["word"].num_chunks <= 4


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_other_tokenizers_when_cache_is_full(monkeypatch, name):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = load_reference_tokenizer(path)
    encoder = TextEncoder(path)
    for text in ("Some words, then MORE words.", "Other words, then some."):
        (ids,) = encoder.encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_bitset_best_fit_matches_linear_scan(max_open):
    rng = random.Random(max_open)
    packer = BestFit(20, max_open)
    free_space = {}
    n_sequences = 0
    for length in rng.choices(range(1, 21), k=2_000):
        candidates = [
            sequence_id
            for sequence_id in reversed(free_space)
            if free_space[sequence_id] >= length
        ]
        best_fit_id = min(candidates, key=free_space.get, default=n_sequences)
        if not candidates:
            n_sequences += 1
            if len(free_space) == max_open and length < 20:
                del free_space[min(reversed(free_space), key=free_space.get)]
        remaining_capacity = free_space.pop(best_fit_id, 20)
        if remaining_capacity > length:
            free_space[best_fit_id] = remaining_capacity - length
        assert packer.place(length) == (best_fit_id, 20 - remaining_capacity)


def test_edge_case_rows_round_trip_through_packing(spark, tokenizer):
    texts = generate_edge_case_texts()
    pieces_df = with_conflicting_columns(
        cut_into_pieces(create_documents_df(spark, texts))
    )
    packed_df = pack_pieces(
        pieces_df, len(texts), open_sequences=4, documents_per_stream=7
    )
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(
        expected_pieces(tokenizer, texts)
    )
    assert {(row.lot, row.stream) for row in rows} == {("lot", "stream")}

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert {
        sequence_id: len(ids) // 4 for sequence_id, ids in sequences.items()
    } == compute_sequence_lengths(rows)
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_broadcast_tokenizer_unpickles_without_package_installed(
    spark, monkeypatch, tmp_path
):
    docs_df = create_documents_df(spark, [])
    broadcast_values = []
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_values.append)
    cut_into_pieces(docs_df)
    script = "import pickle, sys; sys.modules['tallyworks'] = None; pickle.load(sys.stdin.buffer)"
    command = [sys.executable, "-c", script]
    subprocess.run(
        command, input=pickle.dumps(broadcast_values[0]), cwd=tmp_path, check=True
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def test_job_packs_generated_documents_with_minimal_padding(spark, tokenizer):
    table = pq.read_table(
        f"{get_shared_data_dir('sf0.01')}/documents.parquet"
    ).to_pydict()
    expected = expected_pieces(
        tokenizer, list(zip(table["doc_id"], table["text"], strict=True))
    )
    rows = jobs.best_fit_packing(spark, get_shared_data_dir("sf0.01")).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        (*p[:4], zlib.crc32(p[4])) for p in expected
    )
    sequence_lengths = compute_sequence_lengths(rows)
    assert sequence_lengths.total() > 0.995 * 1_024 * len(sequence_lengths)
