"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) tracks the number of open
sequences at each fill level and places each document to minimize the sum of the squared counts.
This keeps gaps of all sizes available, so most sequences are closed by an exact fit.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import batched, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.llm.columns import sanitize_text
from quaymart.llm.tasks import map_batches, slice_text_batches
from quaymart.llm.tokens import TextEncoder

CONTEXT_LENGTH = 2048
MAX_OPEN_SEQUENCES = 4096
MIN_SPLIT_TOKENS = 16

ID_BYTES = 4

_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_PIECES_ARROW_TYPE = pa.list_(pa.struct(dict.fromkeys(_PIECE_FIELDS, pa.int64())))
_SEQUENCES_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: bigint' for name in _PIECE_FIELDS)}>>"
)
_NO_SEQUENCE = 1 << 40


class Piece(NamedTuple):
    """A contiguous span of token ids at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> "Piece":
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start:stop].copy(),
        )


class SumOfSquaresPacker:
    """Online bin packer that consumes documents and yields each closed sequence as a list of pieces."""

    def __init__(
        self,
        window: int = CONTEXT_LENGTH,
        max_open: int = MAX_OPEN_SEQUENCES,
        min_cut: int = MIN_SPLIT_TOKENS,
    ):
        self._window = window
        self._max_open = max_open
        self._min_cut = min_cut
        # Empty and full sequences are never open, so the first and last counts stay zero.
        self.level_counts = np.zeros(window + 1, np.int64)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)
        self._open_count = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> Iterator[list[Piece]]:
        """Pack a document and yield closed sequences. Long documents are split into full windows and a remainder."""
        document = Piece(doc_id, len(token_ids), 0, token_ids)
        for start in range(0, len(token_ids), self._window):
            piece = document.part(start, start + self._window)
            level = self.best_level(len(piece.ids))
            sequence = self._take(level) if level else []
            sequence.append(piece)
            if level + len(piece.ids) == self._window:
                yield sequence
            else:
                self._put(level + len(piece.ids), sequence)
        if self._open_count > self._max_open:
            yield self._close_fullest()

    def finish(self) -> Iterator[list[Piece]]:
        """Flush all remaining open sequences."""
        while self._open_count:
            yield self._close_fullest()

    def best_level(self, size: int) -> int:
        """Return the highest fill level at which a piece minimizes the sum of squares; 0 means a new sequence."""
        source_counts = self.level_counts[: self._window - size + 1]
        target_counts = self.level_counts[size:]
        cost_delta = 2 * target_counts + 1
        cost_delta[-1] = 0
        cost_delta[1:] += np.where(
            source_counts[1:] > 0, 1 - 2 * source_counts[1:], _NO_SEQUENCE
        )
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def _close_fullest(self) -> list[Piece]:
        """Close the fullest open sequence, filling its gap with tokens from the emptiest ones."""
        level = int(np.flatnonzero(self.level_counts)[-1])
        sequence = self._take(level)
        gap = self._window - level
        while gap >= self._min_cut and self._open_count:
            source_level = int(np.flatnonzero(self.level_counts)[0])
            source = self._take(source_level)
            piece = source.pop()
            if len(piece.ids) > gap:
                source.append(piece.part(gap))
                piece = piece.part(0, gap)
            sequence.append(piece)
            gap -= len(piece.ids)
            if source:
                self._put(source_level - len(piece.ids), source)
        return sequence

    def _take(self, level: int) -> list[Piece]:
        self.level_counts[level] -= 1
        self._open_count -= 1
        return self._open[level].pop()

    def _put(self, level: int, sequence: list[Piece]) -> None:
        self.level_counts[level] += 1
        self._open_count += 1
        self._open[level].append(sequence)


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    window: int = CONTEXT_LENGTH,
    max_open: int = MAX_OPEN_SEQUENCES,
    min_cut: int = MIN_SPLIT_TOKENS,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `window` tokens.

    Returns one row per sequence: `sequence_id` (unique but not consecutive), `n_tokens`, `ids` and `pieces`.
    `ids` holds little-endian uint32 token ids; use `pad_sequences` to pad them. Each piece records its
    `doc_id`, `start` in the document, `length`, document length (`doc_tokens`) and `offset` in the sequence.

    Partitions are packed independently, so there is no shuffle or key skew. Rows are sorted by hash
    within each partition to make task retries deterministic. A task keeps at most `max_open` sequences
    open. Above that limit and at the end of the partition, it splits documents to fill gaps of at least
    `min_cut` tokens. With `min_cut=window`, documents that fit in a window are never split.

    Null or empty text produces only the end-of-text token. Duplicate rows and null ids are packed
    normally, empty input produces no sequences, and other columns are ignored.
    """
    if min(window, max_open, min_cut) < 1:
        raise ValueError("window, max_open and min_cut must be positive")
    sanitized = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text("text").alias("text")
    )
    ordered = sanitized.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    make_packer = partial(SumOfSquaresPacker, window, max_open, min_cut)
    return map_batches(
        ordered,
        lambda batches: _to_record_batches(_pack(batches, encoder, make_packer())),
        _SEQUENCES_SCHEMA,
    )


def pad_sequences(
    sequences: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Right-pad `ids` to `window` tokens unless `n_tokens` is a power of two. `n_tokens` excludes padding."""
    padded = F.rpad(
        "ids", window * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its metadata, `sequence_id` and slice of `ids`."""
    pieces_with_ids = F.transform(
        "pieces",
        lambda piece: piece.withField(
            "ids",
            F.substring("ids", piece.offset * ID_BYTES + 1, piece.length * ID_BYTES),
        ),
    )
    return sequences.select("sequence_id", F.inline(pieces_with_ids))


def _pack(
    batches: Iterator[pa.RecordBatch], encoder: TextEncoder, packer: SumOfSquaresPacker
) -> Iterator[list[Piece]]:
    for batch in slice_text_batches(batches):
        token_ids, lengths = encoder.encode(batch["text"])
        for doc_id, doc_token_ids in zip(
            batch["doc_id"].to_pylist(), np.split(token_ids, np.cumsum(lengths)[:-1])
        ):
            yield from packer.add(doc_id, doc_token_ids)
    yield from packer.finish()


def _to_record_batches(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
    sequence_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batched(sequences, 256):
        id_buffers = [
            np.concatenate([piece.ids for piece in sequence], dtype="<u4").tobytes()
            for sequence in batch
        ]
        yield pa.record_batch(
            {
                "sequence_id": [next(sequence_ids) for _ in batch],
                "n_tokens": [len(buffer) // ID_BYTES for buffer in id_buffers],
                "ids": id_buffers,
                "pieces": pa.array(
                    [list(_iter_piece_metadata(sequence)) for sequence in batch],
                    _PIECES_ARROW_TYPE,
                ),
            }
        )


def _iter_piece_metadata(sequence: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in sequence:
        yield piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset
        offset += len(piece.ids)
