"""Tests for the token store: lossless round trips, random access and corruption handling."""

from __future__ import annotations

import json
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tenantlake.errors import ParameterError
from tenantlake.llm import jobs, tokenizer
from tenantlake.llm.token_store import read_tokens, write_tokens
from tenantlake.llm.tokenizer import Encoder
from tests.building import make_df
from tests.comparing import sorted_rows
from tests.llm.corpus import make_documents, random_text, with_clashing_columns

WORD_BPE, BYTE_BPE = (
    Path(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)
EDGE_CASE_STRINGS = [
    *" \t\n\r\x0b\x1c\x85\xa0 ́\x00aE'sΣİ7日🔩.,=\u0338",
    "<|endoftext|>",
    "'ll",
]


def reference_token_ids(tokenizer_path, texts):
    encodings = Tokenizer.from_file(str(tokenizer_path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def stored(tokens_df):
    rows = tokens_df.orderBy("start").collect()
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


@pytest.fixture(scope="module")
def short_texts():
    rng = random.Random(1)
    return {doc_id: random_text(rng, 12) for doc_id in range(600)}


@pytest.fixture
def store(spark, tmp_path, short_texts):
    write_tokens(
        make_documents(spark, short_texts),
        str(tmp_path),
        WORD_BPE,
        1,
        dictionary_bytes=4096,
    )
    return tmp_path


def test_encoder_with_word_cache_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 20)
    encoder = Encoder(WORD_BPE.read_text())
    reference = Tokenizer.from_file(str(WORD_BPE))

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map(
                "".join
            )
        )
    )
    def assert_matches_reference(texts):
        actual = [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


@pytest.mark.parametrize("file, end_id", [(WORD_BPE, 1), (BYTE_BPE, 70_000)])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, file, end_id):
    rng = random.Random(2)
    rows = [
        (rng.randrange(-(2**62), 2**62), random_text(rng, 30, "de")) for _ in range(100)
    ]
    rows += [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, random_text(rng, 60_000)),
        (5, "b"),
        (5, "b"),
        (5, "a"),
    ]
    docs_df = with_clashing_columns(make_documents(spark, [*rows, (None, "left out")]))
    write_tokens(docs_df, str(tmp_path / "a [b]%"), file, end_id)

    doc_ids, texts = zip(*sorted((doc_id, text or "") for doc_id, text in rows))
    token_ids = [[*ids, end_id] for ids in reference_token_ids(file, texts)]
    expected = list(zip(doc_ids, accumulate(map(len, token_ids), initial=0), token_ids))
    assert stored(read_tokens(spark, str(tmp_path / "a [b]%"))) == expected


def test_reads_single_document_by_offset(spark, store, short_texts):
    (token_ids,) = reference_token_ids(WORD_BPE, [short_texts[77]])
    (entry,) = spark.read.parquet(str(store / "index")).filter("doc_id = 77").collect()
    compressed = (store / "shards" / entry.shard).read_bytes()[entry.offset :][
        : entry.length
    ]
    dictionary = zstandard.ZstdCompressionDict((store / "dictionary.zstd").read_bytes())
    decompressed = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
    assert np.frombuffer(decompressed, "<u2").tolist() == [*token_ids, 1]
    selected_df = read_tokens(
        spark, str(store), make_df(spark, "doc_id long", [(77,), (77,), (-1,)])
    )
    assert stored(selected_df) == [stored(read_tokens(spark, str(store)))[77]]


def test_dictionary_improves_compression_of_short_documents(spark, store):
    rows = read_tokens(spark, str(store)).collect()
    packed_ids = (np.frombuffer(row.ids, "<u4").astype("<u2").tobytes() for row in rows)
    baseline_bytes = sum(
        map(
            len, map(zstandard.ZstdCompressor(write_checksum=True).compress, packed_ids)
        )
    )
    assert sum(row.stored_bytes for row in rows) < 0.85 * baseline_bytes
    manifest = json.loads((store / "manifest.json").read_text())
    assert manifest["n_tokens"] == sum(row.n_tokens for row in rows)


def test_ignores_orphaned_shard_and_detects_dictionary_mismatch(spark, store):
    (store / "shards" / "00000000-abandoned.bin").write_bytes(b"half a shard")
    assert read_tokens(spark, str(store)).count() == 600
    with pytest.raises(ParameterError):
        write_tokens(make_documents(spark, {}), str(store), WORD_BPE, 1)
    (store / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="another dictionary"):
        read_tokens(spark, str(store)).collect()


@pytest.mark.parametrize("texts", [{}, {9: "Two words", 3: None}])
def test_job_returns_summary_for_empty_or_tiny_input(spark, texts):
    token_ids = [
        [*ids, 1]
        for ids in reference_token_ids(
            WORD_BPE, [texts[i] or "" for i in sorted(texts)]
        )
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    checksums = (zlib.crc32(np.array(ids, "<u4")) for ids in token_ids)
    summary_df = jobs.write_and_read_tokens(make_documents(spark, texts)).drop(
        "stored_bytes"
    )
    assert sorted_rows(summary_df) == list(
        zip(sorted(texts), starts, map(len, token_ids), checksums)
    )
