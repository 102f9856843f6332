"""Finding benchmark items in documents, word for word or slightly changed.

A window of as many words as an item has is slid over the text. Its SimHash fingerprint is looked up
in a multi-index of the items' fingerprints, which returns every item within a Hamming radius. The
weighted Jaccard similarity of the two sets of shingles then decides. A shingle weighs as much as it
has characters, once for each time it occurs, so runs of short, common words count for little.

A window can reach a similarity only if that share of its weight lies in shingles of items of its
size. The other windows are passed over without a fingerprint, which loses no match.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.functions.rows import spare_name
from quaymart.llm.arrays import bounds_of, find, pack_bits, ranges, unpack_bits
from quaymart.llm.columns import readable
from quaymart.llm.tasks import per_text
from quaymart.llm.words import Words, plain_words, shingle_hashes, word_hashes
from quaymart.operators.ranking import running_totals
from quaymart.sources.scratch import discard, materialize, materialize_measuring

SHARD_BYTES = 16 << 20

_PASSAGES = "array<struct<item_id: bigint, first_word: bigint, n_words: bigint, distance: bigint, similarity: double>>"
_PASSAGE = pa.struct(
    {
        **dict.fromkeys(["item_id", "first_word", "n_words", "distance"], pa.int64()),
        "similarity": pa.float64(),
    }
)
# So many shingles are unpacked into bits, and so many windows looked up, at a time.
_SHINGLES_AT_ONCE, _WINDOWS_AT_ONCE = 1 << 15, 256


@dataclass(frozen=True)
class MatchRule:
    """When a window counts as an item.

    At a similarity of 0.8 fingerprints differ in 10 bits on average, and in at most 17 over 99 times in 100.
    An item with fewer words than a shingle has to occur whole. One with fewer than `min_item_words`
    is ordinary language rather than a leak, and matches nothing.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 17
    blocks: int = 6
    min_item_words: int = 3

    def __post_init__(self):
        if (
            min(self.shingle_words, self.min_item_words) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "shingles and items need a word, and the similarity must be above 0 and at most 1"
            )
        if not 4 <= self.blocks <= 64 or self.radius < 0:
            raise ValueError(
                "fingerprints take 4 to 64 blocks, and the radius must not be negative"
            )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within the radius differ by at most `radius // blocks` bits in one of their blocks,
    so probing each block's table that far finds every one of them.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        for low, high in pairwise(64 * block // blocks for block in range(blocks + 1)):
            values = np.arange(1 << high - low, dtype=np.uint64)
            keys = fingerprints >> low & values[-1]
            flips = values[np.bitwise_count(values) <= radius // blocks]
            self._tables.append(
                (low, values[-1], flips, np.sort(keys), np.argsort(keys))
            )

    def search(self, queries: np.ndarray) -> np.ndarray:
        """A row of query number, fingerprint number and distance for each pair within the radius."""
        found = []
        for low, mask, flips, keys, numbers in self._tables:
            probes, places = find(
                keys, ((queries >> low & mask)[:, None] ^ flips).ravel()
            )
            asked, met = probes // len(flips), numbers[places]
            distances = np.bitwise_count(queries[asked] ^ self._fingerprints[met])
            found.append(
                np.column_stack([asked, met, distances])[distances <= self._radius]
            )
        return np.unique(np.concatenate(found), axis=0)


@dataclass(frozen=True)
class _Shingles:
    """Hash and weight of the shingle that starts at each word of some texts laid end to end."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: Words, width: int) -> "_Shingles":
        characters = bounds_of(pc.utf8_length(words.distinct).to_numpy()[words.codes])
        ends = np.minimum(np.arange(len(words.codes)) + width, len(words.codes))
        hashes = shingle_hashes(word_hashes(words.distinct)[words.codes], width)
        return cls(hashes, (characters[ends] - characters[:-1]).astype(np.int32))

    def fingerprints(self, starts: np.ndarray, size: int) -> np.ndarray:
        """The weighted SimHash of the `size` shingles from each start."""
        fingerprints = []
        for group in np.array_split(
            starts, min(len(starts), math.ceil(len(starts) * size / _SHINGLES_AT_ONCE))
        ):
            places = group[:, None] + np.arange(size)
            bits = unpack_bits(self.hashes[places.ravel()]).reshape(-1, size, 64)
            weights = self.weights[places].astype(np.int64)
            fingerprints.append(
                pack_bits(
                    2 * np.einsum("ws,wsb->wb", weights, bits)
                    > weights.sum(axis=1)[:, None]
                )
            )
        return np.concatenate(fingerprints)

    def bag(self, start: int, size: int) -> Counter:
        """The total weight of each different shingle among the `size` from `start`."""
        bag = Counter()
        window = slice(start, start + size)
        for shingle, weight in zip(
            self.hashes[window].tolist(), self.weights[window].tolist()
        ):
            bag[shingle] += weight
        return bag


class _ItemGroup:
    """The items whose shingles have one width, with an index for each number of shingles."""

    def __init__(
        self,
        item_ids: list,
        words: Words,
        members: np.ndarray,
        width: int,
        rule: MatchRule,
    ):
        self._item_ids = item_ids
        self._width = width
        self._rule = rule
        self._shingles = _Shingles.of(words, width)
        self._starts = bounds_of(words.counts)[:-1]
        sizes = words.counts[members] - width + 1
        self._by_size = {}
        for size in np.unique(sizes).tolist():
            items = members[sizes == size]
            fingerprints = self._shingles.fingerprints(self._starts[items], size)
            self._by_size[size] = items, HammingIndex(
                fingerprints, rule.radius, rule.blocks
            )

        hashes = self._shingles.hashes[ranges(self._starts[members], sizes)]
        uses = pa.table(
            {"hash": hashes, "size": np.repeat(sizes, sizes).astype(np.int32)}
        )
        known = uses.group_by(["hash", "size"]).aggregate([]).sort_by("hash")
        self._known = known["hash"].to_numpy()
        self._known_sizes = known["size"].to_numpy()
        # A one-hash Bloom filter spares most shingles the binary search.
        self._may_be_known = np.zeros(1 << (8 * len(hashes)).bit_length(), bool)
        self._may_be_known[hashes & len(self._may_be_known) - 1] = True

    def passages(self, words: Words) -> Iterator[tuple[int, dict]]:
        """The text number and the description of every matching window."""
        shingles = _Shingles.of(words, self._width)
        bounds = bounds_of(words.counts)
        for size, starts in self._promising_windows(shingles, bounds):
            items, index = self._by_size[size]
            for window, member, distance in index.search(
                shingles.fingerprints(starts, size)
            ).tolist():
                start, item = starts[window], items[member]
                found = shingles.bag(start, size)
                wanted = self._shingles.bag(self._starts[item], size)
                common = (found & wanted).total()
                similarity = common / (found.total() + wanted.total() - common)
                if similarity >= self._rule.similarity:
                    text = np.searchsorted(bounds, start, "right") - 1
                    yield text, {
                        "item_id": self._item_ids[item],
                        "first_word": start - bounds[text],
                        "n_words": size + self._width - 1,
                        "distance": distance,
                        "similarity": similarity,
                    }

    def _promising_windows(
        self, shingles: _Shingles, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Sizes with starts of windows that lie in one text and have enough weight in known shingles."""
        maybe = np.flatnonzero(
            self._may_be_known[shingles.hashes & len(self._may_be_known) - 1]
        )
        matched, entries = find(self._known, shingles.hashes[maybe])
        weight_before = bounds_of(shingles.weights)
        for size in np.unique(self._known_sizes[entries]).tolist():
            hits = np.unique(maybe[matched[self._known_sizes[entries] == size]])
            texts = np.searchsorted(bounds, hits, "right") - 1
            # Each window is listed under the first hit in it.
            earliest = np.maximum.reduce(
                [hits - size + 1, bounds[texts], np.append(0, hits[:-1] + 1)]
            )
            latest = np.minimum(hits, bounds[texts + 1] - size - self._width + 1)
            starts = ranges(earliest, np.maximum(latest - earliest + 1, 0))
            known_before = bounds_of(shingles.weights[hits])
            known = (
                known_before[np.searchsorted(hits, starts + size)]
                - known_before[np.searchsorted(hits, starts)]
            )
            starts = starts[
                known / (weight_before[starts + size] - weight_before[starts])
                >= self._rule.similarity
            ]
            for first in range(0, len(starts), _WINDOWS_AT_ONCE):
                yield size, starts[first : first + _WINDOWS_AT_ONCE]


class BenchmarkIndex:
    """Searches texts for a list of items."""

    def __init__(self, item_ids: list, texts: pa.Array, rule: MatchRule):
        words = plain_words(texts)
        widths = np.where(
            words.counts >= rule.min_item_words,
            np.minimum(words.counts, rule.shingle_words),
            0,
        )
        self._groups = [
            _ItemGroup(item_ids, words, np.flatnonzero(widths == width), width, rule)
            for width in np.unique(widths[widths > 0]).tolist()
        ]

    def passages(self, texts: pa.Array) -> pa.Array:
        """For each text, the best window of every item in it: the most similar one, and of those the first."""
        words = plain_words(texts)
        best = [{} for _ in range(len(texts))]
        for group in self._groups:
            for text, passage in group.passages(words):
                rivals = best[text].get(passage["item_id"], passage), passage
                best[text][passage["item_id"]] = min(
                    rivals, key=lambda one: (-one["similarity"], one["first_word"])
                )
        return pa.array(
            [list(passages.values()) for passages in best], pa.list_(_PASSAGE)
        )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    column: str = "passages",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add an array of the benchmark's items `(item_id, text)` that each whole `text` holds, by `item_id`.

    Each entry gives the best window's `first_word` (from 0), `n_words`, bit `distance` and `similarity`.
    Case, punctuation and spacing are ignored. Every row is kept, repeated ones too, and only a column
    of the new one's name is replaced. Null and empty texts match nothing on either side. Items that
    share an id, or have none, are reported as one.

    Documents are not shuffled. The index is sent to them in shards of at most `shard_bytes` of text
    plus one item; a larger benchmark takes one pass over the documents per shard, with the same result.
    """
    items = benchmark.select(
        F.col("item_id").cast("bigint"), readable("text").alias("text")
    ).distinct()
    sizes = items.groupBy("item_id").agg(
        F.sum(F.octet_length("text") + 1).alias("size")
    )
    shards = running_totals(sizes, ["item_id"], end=F.col("size"))
    shards = shards.selectExpr(
        "item_id AS member", f"(end - size) div {shard_bytes} AS shard"
    )
    items, measured = materialize_measuring(
        items.join(shards, F.expr("item_id <=> member")),
        shards=F.sort_array(F.collect_set("shard")),
    )
    passages, passes = F.array().cast(_PASSAGES), []
    for number, shard in enumerate(measured["shards"]):
        if number:
            documents = materialize(documents.withColumn(column, passages))
            passages = F.col(column)
            discard(*passes)
            passes = [documents]
        rows = items.filter(F.col("shard") == shard).select("item_id", "text").toArrow()
        index = BenchmarkIndex(
            rows["item_id"].to_pylist(), rows["text"].combine_chunks(), rule
        )
        passages = F.concat(passages, per_text(documents, index.passages, _PASSAGES))
    discard(items)
    return documents.withColumn(column, F.sort_array(passages))


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """The rows, unchanged, in which `find_benchmark_passages` finds nothing."""
    passages = spare_name(documents, "passages")
    return (
        find_benchmark_passages(documents, benchmark, rule, passages)
        .filter(F.size(passages) == 0)
        .drop(passages)
    )
