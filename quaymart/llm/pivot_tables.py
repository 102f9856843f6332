"""Hamming radius search over 64-bit fingerprints using pivot-based filtering.

Each fingerprint is mapped to a vector of Hamming distances to 64 fixed pivots. By the triangle inequality,
two fingerprints within a radius differ by at most that radius in every coordinate. Pairs that exceed
this bound are pruned, and exact distances are computed only for the remaining candidates.

The distance table also determines partitioning. The first 33 pivots form a chain in which each differs
from the previous one in a disjoint pair of bits. Each step (the difference between adjacent coordinates)
depends only on those two bits, so a bit flip changes a single step. With the steps divided into
`radius + 2` bands, fingerprints within the radius match on at least two bands and share the cell
(bucket) keyed by those bands. Oversized cells are split recursively on their unused steps.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaymart.llm.arrays import mix64
from quaymart.llm.tasks import map_batches
from quaymart.operators.lookups import salted_lookup
from quaymart.operators.sets import union_all
from quaymart.sources.scratch import discard, materialize, materialize_with_metrics

CELL_SIZE = 512

_CHAIN_STEPS = 32
_RANDOM_PIVOTS = mix64(np.arange(1, 33, dtype=np.uint64))
_CHAIN_PIVOTS = _RANDOM_PIVOTS[0] ^ np.array(
    [(1 << 2 * step) - 1 for step in range(_CHAIN_STEPS + 1)], np.uint64
)
PIVOTS = np.concatenate([_CHAIN_PIVOTS, _RANDOM_PIVOTS[1:]])

# `unused` is a bitmask of the steps in which the cell's members may still differ.
_CELL_ASSIGNMENT_SCHEMA = "cell bigint, unused bigint, fingerprint bigint"


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return Hamming distances with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ PIVOTS).view(
        np.int8
    )


def find_edges_within_radius(
    fingerprints: DataFrame, radius: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return materialized `(src, dst)` edges with the same connectivity as all `fingerprint` pairs within `radius`.

    Expects distinct fingerprints. Cells larger than `cell_size` are split while enough unused steps remain.
    This affects only how work is distributed, not the connected components. Each task connects the members
    of a local component to its smallest member, so dense components don't produce an edge per pair.
    """
    if not 0 <= radius <= _CHAIN_STEPS - 2:
        raise ValueError(
            f"the radius must be between 0 and {_CHAIN_STEPS - 2}, not {radius}"
        )
    pending = fingerprints.selectExpr(
        "0L AS cell", f"{(1 << _CHAIN_STEPS) - 1}L AS unused", "fingerprint"
    )
    leaf_assignments, intermediates = [], []
    while True:
        assignments = materialize(
            map_batches(pending, partial(_split_cells, radius), _CELL_ASSIGNMENT_SCHEMA)
        )
        can_split = F.min(F.bit_count("unused")) >= radius + 2
        cell_stats = assignments.groupBy("cell").agg(
            F.count("*").alias("size"), can_split.alias("divisible")
        )
        candidate_cells, metrics = materialize_with_metrics(
            cell_stats.filter("size > 1").selectExpr(
                "cell", f"divisible AND size > {cell_size} AS crowded"
            ),
            crowded=F.count_if("crowded"),
        )
        intermediates += [assignments, candidate_cells]
        flagged = salted_lookup(assignments, candidate_cells, ["cell"], "fingerprint")
        leaf_assignments.append(
            flagged.filter("NOT crowded").select("cell", "fingerprint")
        )
        if not metrics["crowded"]:
            break
        pending = flagged.filter("crowded").select(assignments.columns)
    partitioned = (
        union_all(leaf_assignments)
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
    )
    edges = materialize(
        map_batches(partitioned, partial(_link_cells, radius), "src bigint, dst bigint")
    )
    discard(*intermediates)
    return edges


def find_pairs_within_radius(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return a (2, n) array of index pairs for fingerprints in the same cell and within Hamming distance `radius`."""
    distances = compute_pivot_distances(fingerprints)
    order = np.lexsort([distances[:, -1], cells])
    cells = cells[order]
    fingerprints = fingerprints[order].view(np.uint64)
    distances = distances[order]
    # Sorting makes candidates contiguous, so scan ahead until the cell changes or the last pivot rules out a match.
    left = np.arange(len(cells))
    lag = 0
    pairs = [np.zeros((2, 0), np.int64)]
    while len(left):
        lag += 1
        left = left[left + lag < len(cells)]
        left = left[
            (cells[left + lag] == cells[left])
            & (distances[left + lag, -1] - distances[left, -1] <= radius)
        ]
        candidates = left[
            np.abs(distances[left] - distances[left + lag]).max(axis=1) <= radius
        ]
        matches = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + lag])
            <= radius
        ]
        pairs.append(np.stack([matches, matches + lag]))
    return order[np.concatenate(pairs, axis=1)]


def _split_cells(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, masks, fingerprints = (column.to_numpy() for column in batch.columns)
        for mask in np.unique(masks).tolist():
            members = fingerprints[masks == mask]
            # Encode each step (-2, 0 or 2) as a digit from 1 to 3 in its own two-bit field of the cell key.
            digits = (
                np.diff(compute_pivot_distances(members)[:, : _CHAIN_STEPS + 1]) // 2
                + 2
            ).astype(np.uint64)
            digits <<= np.arange(0, 2 * _CHAIN_STEPS, 2, dtype=np.uint64)
            parent_cells = cells[masks == mask].view(np.uint64)
            unused_steps = [step for step in range(_CHAIN_STEPS) if mask >> step & 1]
            for band_a, band_b in combinations(
                [unused_steps[band :: radius + 2] for band in range(radius + 2)], 2
            ):
                child_cells = mix64(
                    parent_cells + digits[:, band_a + band_b].sum(axis=1)
                ).view(np.int64)
                child_masks = np.full(
                    len(members), mask - sum(1 << step for step in band_a + band_b)
                )
                yield pa.record_batch(
                    {"cell": child_cells, "unused": child_masks, "fingerprint": members}
                )


def _link_cells(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, fingerprints in _rebatch_by_cell(batches):
        roots = _label_components(
            find_pairs_within_radius(cells, fingerprints, radius), len(cells)
        )
        is_non_root = roots != np.arange(len(cells))
        yield pa.record_batch(
            {"src": fingerprints[roots[is_non_root]], "dst": fingerprints[is_non_root]}
        )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by cell into `(cells, fingerprints)` arrays so that no cell spans two batches."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, [column.to_numpy() for column in batch.columns]], axis=1
        )
        complete_cells, buffer = np.split(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])], axis=1
        )
        yield complete_cells
    yield buffer


def _label_components(edges: np.ndarray, size: int) -> np.ndarray:
    """Label each of `size` nodes with the smallest index in its connected component."""
    labels = np.arange(size)
    while (labels[edges[0]] != labels[edges[1]]).any():
        endpoint_labels = labels[edges]
        np.minimum.at(labels, endpoint_labels.max(axis=0), endpoint_labels.min(axis=0))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels
