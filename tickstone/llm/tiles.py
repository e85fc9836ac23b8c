"""Exact Jaccard comparison of the texts in a tile, a bounded unit of work.

Pairs are represented only as matrix cells. Each tile emits one row per matched text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tickstone.llm import arrays
from tickstone.llm.minhash import SimilarityConfig

TILE_KEYS = ["anchor", "first_block", "second_block"]
LINKS_SCHEMA = "node long, root long, links long"

_MAX_MATRIX_CELLS = 1 << 22


def compare_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each matched node's ``links`` count and the ``root`` of its connected component within the tile.

    Input rows must be sorted by tile and node.
    """
    num_bands = similarity.banding().bands
    for batch in _rebatch_by_tile(batches):
        shingles, shingle_bounds = similarity.shingles(batch["text"])
        anchors = _anchors_by_band(batch["collisions"], num_bands)
        node, copies, core, block, anchor, first_block, second_block = (
            batch[name].to_numpy()
            for name in ["node", "copies", "core", "block", *TILE_KEYS]
        )
        links = np.zeros(len(batch), np.int64)
        root = node.copy()
        for start, end in pairwise(_tile_bounds(batch).tolist()):
            rows = slice(start, end)
            pairs = _owned_pairs(anchors[rows], anchor[start]) & (
                core[rows, None] != core[rows]
            )
            if first_block[start] != second_block[start]:
                pairs &= block[rows, None] != block[rows]
            if pairs.any():
                bounds = shingle_bounds[start : end + 1]
                pairs &= (
                    pairwise_jaccard(
                        shingles[bounds[0] : bounds[-1]], bounds - bounds[0]
                    )
                    >= similarity.threshold
                )
                links[rows], root[rows] = (
                    pairs @ copies[rows],
                    node[rows][_find_component_roots(pairs)],
                )
        yield pa.record_batch({"node": node, "root": root, "links": links}).filter(
            links > 0
        )


def pairwise_jaccard(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the Jaccard similarity matrix of the shingle sets delimited by ``bounds``."""
    num_sets = len(bounds) - 1
    cells = np.sort(
        np.unique(shingles, return_inverse=True)[1] * num_sets
        + arrays.offsets_to_segment_ids(bounds)
    )
    column, row = np.divmod(cells[np.diff(cells, prepend=-1) > 0], num_sets)
    sizes = np.bincount(row, minlength=num_sets)
    is_shared = np.bincount(column) > 1
    row = row[is_shared[column]]
    column = (np.cumsum(is_shared) - 1)[column[is_shared[column]]]
    intersections = np.zeros((num_sets, num_sets))
    num_columns = is_shared.sum()
    chunk_width = max(1, _MAX_MATRIX_CELLS // num_sets)
    for start in range(0, num_columns, chunk_width):
        chunk = slice(*np.searchsorted(column, [start, start + chunk_width]))
        incidence = np.zeros(
            (num_sets, min(chunk_width, num_columns - start)), np.float32
        )
        incidence[row[chunk], column[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _owned_pairs(anchors: np.ndarray, anchor: int) -> np.ndarray:
    """Return a mask of pairs whose first colliding band has this ``anchor``, so each pair is counted once."""
    collisions = anchors[:, None] == anchors
    return collisions.any(axis=2) & (
        np.take_along_axis(anchors, collisions.argmax(axis=2), axis=1) == anchor
    )


def _anchors_by_band(collisions: pa.Array, num_bands: int) -> np.ndarray:
    """Return each row's anchor per band, using a sentinel unique to the row for bands without a collision."""
    anchors = np.repeat(-1 - np.arange(len(collisions))[:, None], num_bands, axis=1)
    band, anchor = (field.to_numpy() for field in collisions.flatten().flatten())
    anchors[arrays.offsets_to_segment_ids(collisions.offsets.to_numpy()), band] = anchor
    return anchors


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    prev_roots = None
    roots = np.arange(len(adjacency))
    while not np.array_equal(prev_roots, roots):
        prev_roots = roots
        roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        roots = roots[roots]
    return roots


def _tile_bounds(batch: pa.RecordBatch) -> np.ndarray:
    key_changed = np.any(
        [np.diff(batch[name].to_numpy()) != 0 for name in TILE_KEYS], axis=0
    )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield small batches aligned to tile boundaries.

    Most tiles hold only two texts, so batching them amortizes the per-call overhead.
    """
    pending = []
    for chunk in arrays.split_batches(batches):
        batch = pa.concat_batches([*pending, chunk])
        last_tile_start = _tile_bounds(batch)[-2]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending
