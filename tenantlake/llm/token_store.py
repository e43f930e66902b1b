"""Store token ids in binary shards, compressing each document separately with a shared dictionary.

Short documents compress poorly on their own, and multi-document blocks prevent random access. A
zstandard dictionary trained on id arrays gives small frames that are each read with one seek::

    <store>/dictionary.zstd    the compression dictionary
    <store>/shards/*.bin       the dictionary's SHA-256, then one frame per document by doc_id
    <store>/index/             Parquet: doc_id, shard, offset, length, n_tokens, start_in_shard
    <store>/manifest.json      id type, end id, hashes, and each shard's first token position

Every task attempt writes a uniquely named shard, and only committed attempts are indexed, so a lost
executor leaves at most an orphaned file. The manifest is written last. Tasks open the store through
``pyarrow.fs``, so it must be on a file system that Arrow supports.
"""

from __future__ import annotations

import hashlib
import json
import math
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    substring,
)

from tenantlake.errors import ParameterError
from tenantlake.llm.arrays import iter_document_slices, offsets, release_memory
from tenantlake.llm.frames import STEP_SETTINGS, bounded_sample
from tenantlake.llm.tokenizer import Encoder
from tenantlake.session import session_defaults
from tenantlake.sources.storage import Folder, escape_glob

SAMPLE_CHARACTERS = 2048
COMPRESSION_LEVEL = 3

_MANIFEST = "manifest.json"
_DICTIONARY = "dictionary.zstd"
_INDEX_SCHEMA = "doc_id long, shard string, offset long, length long, n_tokens long, start_in_shard long"
_ENCODED_BYTES = 12 << 20
_DECODED_TOKENS = 2 << 20


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    dictionary_bytes: int = 112 << 10,
    sample_documents: int = 2000,
    shard_text_bytes: int = 256 << 20,
) -> None:
    """Tokenize each document in full, append ``end_id``, and write a new store at ``path``.

    The dictionary is trained on the first ``SAMPLE_CHARACTERS`` of at most ``sample_documents``
    documents; it affects only the size of the files. Too few samples give an empty dictionary.

    A null or empty text is stored as ``end_id`` alone, and a text of any length as one frame. Rows
    with duplicate doc_ids, e.g. after oversampling, are all stored, ordered by text. Rows with a
    null doc_id are dropped, other columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists(_DICTIONARY):
        raise ParameterError(f"{path} already holds a token store")
    text = coalesce("text", lit("")).alias("text")
    texts = docs.select(col("doc_id").cast("long"), text).filter("doc_id IS NOT NULL")

    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    id_type, dictionary = _train_dictionary(
        texts, tokenizer_json, end_id, dictionary_bytes, sample_documents
    )
    release_memory()

    store_path = folder.path
    file_system, root = _resolve_file_system(store_path)
    file_system.create_dir(f"{root}/shards")
    with file_system.open_output_stream(
        f"{root}/{_DICTIONARY}", compression=None
    ) as out:
        out.write(dictionary)

    broadcast = spark.sparkContext.broadcast((tokenizer_json, dictionary))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        spark.sparkContext.defaultParallelism, math.ceil(text_bytes / shard_text_bytes)
    )
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _write_shard(batches, store_path, *broadcast.value, end_id, id_type)
        release_memory()

    with session_defaults(spark, STEP_SETTINGS):
        sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            folder / "index"
        )

    shard_totals = sorted(
        _read_index(spark, store_path).groupBy("shard").agg(F.sum("n_tokens")).collect()
    )
    starts = list(accumulate((n_tokens for _, n_tokens in shard_totals), initial=0))
    manifest = {
        "id_type": id_type,
        "end_id": end_id,
        "n_tokens": starts.pop(),
        "tokenizer_sha256": hashlib.sha256(tokenizer_json.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "shard_starts": {
            shard: start for (shard, _), start in zip(shard_totals, starts, strict=True)
        },
    }
    folder.create_text(_MANIFEST, json.dumps(manifest, indent=1))


def read_tokens(
    spark: SparkSession, path: str, doc_ids: DataFrame | None = None
) -> DataFrame:
    """Decode a store, or just the frames of the documents in ``doc_ids``.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens``,
    ``stored_bytes`` and ``ids``, which holds little-endian unsigned 32-bit integers. A corrupt
    frame, or a shard written with a different dictionary, fails the job.
    """
    folder = Folder(spark, path)
    store_path = folder.path
    manifest = spark.sparkContext.broadcast(json.loads(folder.read_text(_MANIFEST)))
    index = _read_index(spark, store_path)
    if doc_ids is not None:
        index = index.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
    # Index rows are far smaller than the data they reference, so use the shard count to size tasks.
    n_shards = max(1, len(manifest.value["shard_starts"]))
    sorted_index = index.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "shard", "offset"
    )
    return sorted_index.mapInArrow(
        lambda batches: _read_frames(batches, store_path, manifest.value),
        "doc_id long, start long, n_tokens long, stored_bytes long, ids binary",
    )


def _read_index(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(escape_glob(f"{store_path}/index"))


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:"):
        return fs.LocalFileSystem(), location.removeprefix("file:")
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _serialize_ids(ids: np.ndarray, end_id: int, id_type: str) -> bytes:
    packed = np.empty(len(ids) + 1, id_type)
    packed[:-1], packed[-1] = ids, end_id
    return packed.tobytes()


def _train_dictionary(
    texts: DataFrame,
    tokenizer_json: str,
    end_id: int,
    dictionary_bytes: int,
    sample_documents: int,
) -> tuple[str, bytes]:
    """Return the narrowest dtype that fits all ids and a dictionary trained on arrays of that dtype."""
    encoder = Encoder(tokenizer_json)
    id_type = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    text_prefix = make_valid_utf8(substring("text", 1, SAMPLE_CHARACTERS)).alias("text")
    sample = bounded_sample(
        texts.select("doc_id", text_prefix), sample_documents, "doc_id"
    )
    encoded = encoder.encode(pa.array([row.text for row in sample], pa.string()))
    serialized = [_serialize_ids(ids, end_id, id_type) for ids in encoded]
    try:
        dictionary = zstandard.train_dictionary(
            dictionary_bytes, serialized, k=64, d=6, split_point=1.0
        )
    except zstandard.ZstdError:
        return id_type, b""
    return id_type, dictionary.as_bytes()


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    store_path: str,
    tokenizer_json: str,
    dictionary: bytes,
    end_id: int,
    id_type: str,
) -> Iterator[pa.RecordBatch]:
    """Write one partition's documents as a shard, and yield their index rows."""
    slices = iter_document_slices(batches, _ENCODED_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    encoder = Encoder(tokenizer_json)
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    file_system, root = _resolve_file_system(store_path)
    shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
    with file_system.open_output_stream(
        f"{root}/shards/{shard}", buffer_size=1 << 20
    ) as out:
        bytes_written, tokens_written = (
            out.write(hashlib.sha256(dictionary).digest()),
            0,
        )
        for doc_ids, texts in chain([first_slice], slices):
            lengths, counts = [], []
            for ids in encoder.encode(texts):
                lengths.append(
                    out.write(compressor.compress(_serialize_ids(ids, end_id, id_type)))
                )
                counts.append(len(ids) + 1)
            byte_offsets, token_offsets = bytes_written + offsets(
                lengths
            ), tokens_written + offsets(counts)
            bytes_written, tokens_written = byte_offsets[-1], token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "shard": pa.repeat(shard, len(doc_ids)),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "n_tokens": np.diff(token_offsets),
                    "start_in_shard": token_offsets[:-1],
                }
            )


def _read_frames(
    batches: Iterator[pa.RecordBatch], store_path: str, manifest: dict
) -> Iterator[pa.RecordBatch]:
    """Decode the frames referenced by the index rows, which must be sorted by shard."""
    file_system, root = _resolve_file_system(store_path)
    with file_system.open_input_file(f"{root}/{_DICTIONARY}") as source:
        dictionary = source.read()
    digest = hashlib.sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    rows, buffered_tokens = [], 0
    for shard, shard_entries in groupby(entries, key=lambda entry: entry["shard"]):
        with file_system.open_input_file(f"{root}/shards/{shard}") as source:
            if source.read(len(digest)) != digest:
                raise ValueError(f"shard {shard} was written with another dictionary")
            for entry in shard_entries:
                frame = source.read_at(entry["length"], entry["offset"])
                ids = np.frombuffer(decompressor.decompress(frame), manifest["id_type"])
                rows.append(
                    {
                        "doc_id": entry["doc_id"],
                        "start": manifest["shard_starts"][shard]
                        + entry["start_in_shard"],
                        "n_tokens": len(ids),
                        "stored_bytes": len(frame),
                        "ids": ids.astype("<u4").tobytes(),
                    }
                )
                buffered_tokens += len(ids) + 64
                if buffered_tokens >= _DECODED_TOKENS:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_tokens = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
