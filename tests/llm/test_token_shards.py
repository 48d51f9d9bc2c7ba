"""Tests that token shards round-trip token IDs exactly and that queries match the uncompressed token stream."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import queries
from rollbook.llm.token_shards import write_token_shards
from rollbook.llm.tokenizing import Encoder
from rollbook.llm.wavelet import BitPlane, WaveletMatrix
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    make_random_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

FRAGMENTS = [
    *"aZ9.,'<|> \n\t\r\x1c\x00éß×日\u00a0\u0085\u2003\u0301\U0001f600",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_full_texts(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8"))

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
            min_size=1,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_tokenizer()


def test_encoder_does_not_cache_long_texts_without_spaces():
    encoder = Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))
    baseline_bytes = pa.total_allocated_bytes()
    encoder.encode(pa.array([f"{number}{'日本語' * 300}" for number in range(100)]))
    assert pa.total_allocated_bytes() - baseline_bytes < 10_000


def test_encoder_stays_correct_across_batches_when_cache_is_full(monkeypatch, ids_of):
    monkeypatch.setattr("rollbook.llm.tokenizing._REMEMBERED_BYTES", 20_000)
    encoder = Encoder(Path(tokenizer_path()).read_text(encoding="utf-8"))
    texts = [
        " ".join(
            f"w{text_index * word_index}" for word_index in range(text_index % 7 * 40)
        )
        for text_index in range(600)
    ]
    expected = [ids_of(text)[:-1] for text in texts]
    baseline_bytes = pa.total_allocated_bytes()
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
        assert pa.total_allocated_bytes() - baseline_bytes < 30_000


@pytest.mark.parametrize(
    ("length", "largest"),
    [(1, 0), (511, 5), (512, 255), (1024, 50_256), (9000, 1), (700, 2**32 - 1)],
)
def test_wavelet_matrix_queries_match_original_sequence(length, largest):
    ids = np.random.default_rng(length).integers(
        0, largest, length, np.uint32, endpoint=True
    )
    matrix = WaveletMatrix(
        [BitPlane(plane.data, length) for plane in WaveletMatrix.build(ids).planes]
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_tokens = [*ids[:20].tolist(), 0, -1, largest + 1, 2**40]
    assert matrix.count(np.array(query_tokens)).tolist() == [
        ids.tolist().count(token) for token in query_tokens
    ]
    for token in query_tokens:
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()


def test_queries_span_multiple_shard_files(spark, like_a_cluster, ids_of, tmp_path):
    texts = {3 * number: make_random_text(number, 30) for number in range(60)}
    shards = write_token_shards(
        create_df(spark, texts.items()),
        str(tmp_path),
        tokenizer_path(),
        2,
        shard_bytes=500,
    )
    stream = [
        (token, doc_id, offset)
        for doc_id, text in texts.items()
        for offset, token in enumerate(ids_of(text))
    ]
    counts = Counter(token for token, _, _ in stream)
    frequent_token = counts.most_common(3)[2][0]

    assert (
        len(list((tmp_path / "shards").glob("*.zstd.parquet")))
        == shards.shards().count()
        > 16
    )
    assert dict(shards.count([2, frequent_token, 60_000]).collect()) == {
        2: 60,
        frequent_token: counts[frequent_token],
        60_000: 0,
    }
    expected_occurrences = [
        (position, *location)
        for position, (token, *location) in enumerate(stream)
        if token == frequent_token
    ]
    assert_same_rows(shards.occurrences(frequent_token).collect(), expected_occurrences)
    query_positions = [0, 77, 1500, len(stream) - 1]
    assert dict(shards.tokens_at([*query_positions, -1, len(stream)]).collect()) == {
        position: stream[position][0] for position in query_positions
    }


def test_handles_edge_case_documents(spark, ids_of, tmp_path):
    docs = with_conflicting_columns(create_df(spark, make_edge_case_documents()))
    rows = (
        write_token_shards(docs, str(tmp_path / "odd"), tokenizer_path(), 2)
        .documents()
        .orderBy("start")
        .collect()
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert_same_rows(
        actual,
        [(doc_id, ids_of(text)) for doc_id, text, *_ in make_edge_case_documents()],
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        -(2**63),
        1,
        1,
        2,
        2,
        3,
        4,
        5,
        6,
    ]
    assert [row.start for row in rows] == np.cumsum(
        [0] + [row.n_tokens for row in rows[:-1]]
    ).tolist()
    assert (
        write_token_shards(
            create_df(spark, []), str(tmp_path / "none"), tokenizer_path(), 2
        )
        .documents()
        .collect()
        == []
    )


def test_sample_documents_round_trip(spark, sample_dir, ids_of):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = ids_of(row["text"])
        expected.append(
            (row["doc_id"], start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        start += len(ids)
    assert_same_rows(queries.tokenize_documents(spark, sample_dir).collect(), expected)
