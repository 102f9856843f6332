"""A compact binary format for a tokenized corpus, written and read by Spark tasks.

Token ids are replaced by their corpus-wide frequency rank, most frequent first. Ranks are encoded with
Stream VByte, so the 256 most frequent tokens take one data byte each. An output folder contains:

- `ranks.bin`: the token id for each rank, as uint32;
- `*.tokens`: blocks of whole documents. Each block has a header of three uint64 values (document, token and
  data byte counts); an array of int64 document ids; an array of int64 document lengths; a null mask with one
  byte per document (1 for a null id); the control bytes; the data bytes; and a uint32 CRC-32 of all of these;
- `manifest`: a Parquet table with each block's `file`, `position`, `size` and `start` (the number of
  preceding tokens). It is written last, and readers ignore files that it doesn't list.

All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaymart.llm import stream_vbyte
from quaymart.llm.arrays import counts_to_offsets
from quaymart.llm.columns import sanitize_text
from quaymart.llm.tasks import map_batches, slice_text_batches
from quaymart.llm.tokens import TextEncoder
from quaymart.operators.ranking import with_running_totals
from quaymart.operators.sets import repartition_without_coalescing
from quaymart.sources.files import Folder
from quaymart.sources.outputs import prepare_output_path
from quaymart.sources.scratch import discard, materialize

_RANKS, _MANIFEST = "ranks.bin", "manifest"
_HEADER = struct.Struct("<3Q")
_CHECKSUM = struct.Struct("<I")

# One row per block. `part` and `number` define the order, and `uses` holds the frequency of each of `distinct_ids`.
_TOKENIZED_BLOCKS_SCHEMA = (
    "part bigint, number bigint, doc_ids array<bigint>, lengths array<bigint>, compressed_ids binary, "
    "distinct_ids array<bigint>, uses array<bigint>"
)
_WRITTEN_BLOCKS_SCHEMA = "part bigint, number bigint, file string, position bigint, size bigint, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(documents: DataFrame, encoder: TextEncoder, folder: str) -> None:
    """Tokenize each document's full `text` and write the token ids in ascending `doc_id` order.

    Texts are shuffled and tokenized once; tokens are staged in shared storage until their frequencies are known.
    Each task attempt uses unique file names, so readers never see partial output from a lost executor.
    Existing output in the folder is moved aside. Executors access the folder through `pyarrow.fs`.

    A null or empty text produces only the end-of-document token. Null `doc_id` values sort first, ties are
    ordered by text hash, and duplicate rows are all written. Empty input produces an empty manifest.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    # Use the input partition id as the last range key so a heavily duplicated row can span partitions.
    keyed = rows.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    ordered = keyed.repartitionByRange(
        "doc_id", "text_hash", "origin"
    ).sortWithinPartitions("doc_id", "text_hash")
    blocks = materialize(
        map_batches(
            ordered.select(rows.columns),
            partial(_tokenize, encoder),
            _TOKENIZED_BLOCKS_SCHEMA,
        )
    )

    id_of_rank = _rank_ids_by_frequency(blocks, encoder.id_limit())
    target = Folder(spark, prepare_output_path(spark, folder))
    target.write_bytes(_RANKS, id_of_rank.astype("<u4").tobytes())
    write_partition = partial(
        _write_blocks, target.uri, np.argsort(id_of_rank).astype(np.uint32)
    )
    written_blocks = materialize(
        map_batches(
            blocks.drop("distinct_ids", "uses"), write_partition, _WRITTEN_BLOCKS_SCHEMA
        )
    )
    manifest = with_running_totals(
        written_blocks, ["part", "number"], end=F.col("n_tokens")
    )
    manifest.selectExpr(
        *written_blocks.columns, "end - n_tokens AS start"
    ).write.parquet(f"{target.path}/{_MANIFEST}")
    discard(blocks, written_blocks)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens`, and `ids` as little-endian uint32.

    The read fails if a block is corrupt.
    """
    source = Folder(spark, folder)
    manifest = spark.read.parquet(f"{source.path}/{_MANIFEST}")
    repartitioned = repartition_without_coalescing(
        manifest, "file", "position"
    ).sortWithinPartitions("start")
    return map_batches(
        repartitioned, partial(_read_blocks, source.uri), _DOCUMENTS_SCHEMA
    )


def encode_block(doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = stream_vbyte.encode(ranks)
    ids_and_lengths = np.concatenate([doc_ids.fill_null(0), lengths]).astype("<i8")
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    body = b"".join(
        [
            _HEADER.pack(len(doc_ids), len(ranks), len(data)),
            ids_and_lengths,
            is_null,
            control,
            data,
        ]
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def decode_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Verify the checksum of a block from `encode_block` and return its document ids, lengths and ranks."""
    body = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if checksum != _CHECKSUM.pack(zlib.crc32(body)):
        raise ValueError("a block of tokens doesn't match its checksum")
    n_documents, n_tokens, data_size = _HEADER.unpack_from(body)
    sizes = [
        8 * n_documents,
        8 * n_documents,
        n_documents,
        stream_vbyte.control_size(n_tokens),
        data_size,
    ]
    ids, lengths, is_null, control, data, _ = np.split(
        np.frombuffer(body, np.uint8)[_HEADER.size :], np.cumsum(sizes)
    )
    doc_ids = pa.array(ids.view("<i8"), mask=is_null.view(bool))
    return doc_ids, lengths.view("<i8"), stream_vbyte.decode(control, data, n_tokens)


def _tokenize(
    encoder: TextEncoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_index, batch in enumerate(slice_text_batches(batches)):
        ids, lengths = encoder.encode(batch["text"])
        token_counts = np.bincount(ids)
        block = {
            "part": TaskContext.get().partitionId(),
            "number": block_index,
            "doc_ids": pa.scalar(batch["doc_id"].to_pylist(), pa.list_(pa.int64())),
            "lengths": lengths,
            "compressed_ids": zstandard.compress(
                ids.astype(np.min_scalar_type(ids.max())).tobytes()
            ),
            "distinct_ids": np.flatnonzero(token_counts),
            "uses": token_counts[token_counts > 0],
        }
        yield pa.RecordBatch.from_pylist([block])


def _rank_ids_by_frequency(blocks: DataFrame, id_limit: int) -> np.ndarray:
    """Return all token ids by descending frequency, then ascending id. Collects one row per id to the driver."""
    block_counts = blocks.select(F.inline(F.arrays_zip("distinct_ids", "uses")))
    totals = (
        block_counts.groupBy("distinct_ids").agg(F.sum("uses").alias("uses")).toArrow()
    )
    token_counts = np.zeros(id_limit, np.int64)
    token_counts[totals["distinct_ids"].to_numpy()] = totals["uses"].to_numpy()
    return np.argsort(-token_counts, kind="stable")


def _write_blocks(
    uri: str, rank_of_id: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    blocks = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for partition_id, partition_blocks in groupby(blocks, itemgetter("part")):
        first_block = next(partition_blocks)
        file_name = (
            f"part-{partition_id:06d}-{first_block['number']:06d}-{uuid4().hex}.tokens"
        )
        entries = []
        with fs.open_output_stream(f"{folder}/{file_name}") as stream:
            for block in chain([first_block], partition_blocks):
                lengths, id_bytes = np.array(block["lengths"]), zstandard.decompress(
                    block["compressed_ids"]
                )
                ranks = rank_of_id[
                    np.frombuffer(id_bytes, f"u{len(id_bytes) // lengths.sum()}")
                ]
                encoded = encode_block(
                    pa.array(block["doc_ids"], pa.int64()), lengths, ranks
                )
                location = {
                    "part": partition_id,
                    "number": block["number"],
                    "file": file_name,
                    "position": stream.tell(),
                }
                entries.append(
                    location
                    | {
                        "size": len(encoded),
                        "n_documents": len(lengths),
                        "n_tokens": len(ranks),
                    }
                )
                stream.write(encoded)
        yield pa.RecordBatch.from_pylist(entries)


def _read_blocks(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = _resolve_filesystem(uri)
    with fs.open_input_stream(f"{folder}/{_RANKS}") as stream:
        id_of_rank = np.frombuffer(stream.read(), "<u4")
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{folder}/{entry['file']}") as file:
            doc_ids, lengths, ranks = decode_block(
                file.read_at(entry["size"], entry["position"])
            )
        offsets = counts_to_offsets(lengths)
        ids = [
            doc_tokens.tobytes()
            for doc_tokens in np.split(id_of_rank[ranks], offsets[1:-1])
        ]
        starts = entry["start"] + offsets[:-1]
        yield pa.record_batch(
            {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
        )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
