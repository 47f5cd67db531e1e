"""Short codes for vectors: each part of a vector is named by the nearest entry of a small codebook.

Vectors are scaled to integers and cut into equal parts; every part position
has a codebook of its own, refined in rounds of Lloyd's algorithm. Each task
builds a tree over its parts and one over the entries and walks both at once.
Bounds on the distance between two nodes rule out most combinations; where one
entry is left, the whole node goes to it with its sum, and only the parts of
uncertain leaves are compared one by one. All arithmetic is on integers, so the
codes do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Parts in the lowest nodes of a tree, and numbers in the vectors of one tree.
LEAF = 8
TREE_NUMBERS = 1 << 19
# Larger components could overflow the sums.
LARGEST = 2**24


@dataclass
class Tree:
    """Boxes over points, halved again and again along their widest side; one tree for each part position."""

    points: np.ndarray  # position, point in the order of the tree, component
    order: np.ndarray  # position, point: its row
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # bounds of the nodes; least and greatest components

    @property
    def sums(self) -> np.ndarray:
        """Sums of the first 0, 1, 2, ... points; two of them give the sum of any node."""
        return np.concatenate([np.zeros_like(self.points[:, :1]), np.cumsum(self.points, 1)], 1)


def build_tree(points: np.ndarray, leaf: int) -> Tree:
    """Tree over ``points`` (position, row, component) down to nodes of ``leaf`` points, or up to twice as many."""
    positions, n, _ = points.shape
    order = np.tile(np.arange(n), (positions, 1))
    depth, levels = max(int(np.log2(max(n // leaf, 1))), 0), []
    for level in range(depth + 1):
        bounds = np.arange((1 << level) + 1) * n >> level
        low, high = (f.reduceat(points, bounds[:-1], axis=1) for f in (np.minimum, np.maximum))
        levels.append((bounds, low, high))
        if level < depth:
            node = np.repeat(np.arange(1 << level), np.diff(bounds))
            widest = np.argmax(high - low, 2)[:, node]
            value = np.take_along_axis(points, widest[..., None], 2)[..., 0]
            by = np.argsort(node * (value.max() - value.min() + 1) + value - value.min(), axis=1, kind="stable")
            order = np.take_along_axis(order, by, 1)
            points = np.take_along_axis(points, by[..., None], 1)
    return Tree(points, order, levels)


def nearest(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every part its nearest entry (of equal ones the first), in the order of the tree; sums and counts by entry.

    ``entries`` has position, entry and component.
    """
    positions, n, width = tree.points.shape
    k = entries.shape[1]
    # A power of two gives nodes of one entry each; copies of the last one lose every tie.
    padded = np.concatenate([entries, np.repeat(entries[:, -1:], (1 << (k - 1).bit_length()) - k, 1)], 1)
    others, running = build_tree(padded, 1), tree.sums
    codes = np.zeros((positions, n), np.int64)
    sums, counts = np.zeros((positions, k, width), np.int64), np.zeros((positions, k), np.int64)

    def give(position, first, end, entry):
        np.add.at(sums, (position, entry), running[position, end] - running[position, first])
        np.add.at(counts, (position, entry), end - first)

    position, a, b = np.arange(positions), np.zeros(positions, np.int64), np.zeros(positions, np.int64)
    i = j = 0
    while True:
        (bounds, low, high), (_, least, most) = tree.levels[i], others.levels[j]
        low, high, least, most = low[position, a], high[position, a], least[position, b], most[position, b]
        gap = np.maximum(np.maximum(low - most, least - high), 0)
        reach = np.maximum(high - least, most - low)
        node = position * (len(bounds) - 1) + a
        best = np.full(positions * (len(bounds) - 1), np.iinfo(np.int64).max)
        np.minimum.at(best, node, (reach**2).sum(1))
        near = (gap**2).sum(1) <= best[node]
        position, a, b, node = position[near], a[near], b[near], node[near]
        if j == len(others.levels) - 1:
            alone = np.bincount(node, minlength=len(best))[node] == 1
            whole, first, end = position[alone], bounds[a[alone]], bounds[a[alone] + 1]
            entry = others.order[whole, b[alone]]
            give(whole, first, end, entry)
            size = end - first
            inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            codes[np.repeat(whole, size), np.repeat(first, size) + inside] = np.repeat(entry, size)
            position, a, b = position[~alone], a[~alone], b[~alone]
            if i == len(tree.levels) - 1:
                break
        if i < len(tree.levels) - 1:
            position, a, b, i = np.repeat(position, 2), np.repeat(2 * a, 2), np.repeat(b, 2), i + 1
            a[1::2] += 1
        if j < len(others.levels) - 1:
            position, a, b, j = np.repeat(position, 2), np.repeat(a, 2), np.repeat(2 * b, 2), j + 1
            b[1::2] += 1

    # Uncertain leaves: every part against the entries that are left.
    size = np.diff(bounds)[a]
    inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    part, at, entry = np.repeat(position, size), np.repeat(bounds[a], size) + inside, np.repeat(others.order[position, b], size)
    entry = np.minimum(entry, k - 1)
    far = ((tree.points[part, at] - entries[part, entry]) ** 2).sum(1)
    best = np.full(positions * n, np.iinfo(np.int64).max)
    np.minimum.at(best, part * n + at, far * k + entry)
    place = np.flatnonzero(best < np.iinfo(np.int64).max)
    part, at, entry = place // n, place % n, best[place] % k
    codes[part, at] = entry
    give(part, at, at + 1, entry)
    return codes, sums, counts


def integer_parts(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """The vectors as integers, cut into parts: position, row, component."""
    values = np.asarray(vectors.flatten(), np.float64).reshape(len(vectors), parts, -1)
    scaled = np.floor(values * scale)
    if np.abs(scaled).max(initial=0) > LARGEST:
        raise ValueError(f"vector components must lie within {LARGEST // scale} of zero")
    return scaled.astype(np.int64).transpose(1, 0, 2)


def trees(batches: Iterator[pa.RecordBatch], vector: str, parts: int, scale: int) -> Iterator[tuple[pa.RecordBatch, Tree]]:
    """The rows in pieces of bounded size, each with its tree."""
    for batch in batches:
        if not len(batch):
            continue
        rows = max(1, TREE_NUMBERS * len(batch) // max(len(batch.column(vector).flatten()), 1))
        for first in range(0, len(batch), rows):
            piece = batch.slice(first, rows)
            yield piece, build_tree(integer_parts(piece.column(vector), parts, scale), LEAF)


def usable(vectors: DataFrame, vector: str, size: int | None = None) -> DataFrame:
    """Rows whose vector has only finite components (and ``size`` of them, if given)."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col(vector).isNotNull() & finite)
    return rows if size is None else rows.where(F.size(vector) == size)


def fit_codebooks(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> np.ndarray | None:
    """Codebooks for all part positions: position, entry, component. Null if no row is usable.

    They start as the parts of the vectors with the smallest ids (an id that
    repeats counts once, with its least vector). Each round gives every part of
    every vector to its nearest entry and moves the entries to the floored
    means of their parts; entries without parts stay. Only sums leave the tasks.
    Vectors of another length than the first one take no part.
    """
    rows = usable(vectors, vector).where(F.col(key).isNotNull())
    ids = [r[0] for r in rows.select(key).distinct().orderBy(key).limit(entries).collect()]
    start = rows.where(F.col(key).isin(ids)).groupBy(key).agg(F.min(vector).alias("v")).orderBy(key).toArrow() if ids else []
    if not len(start):
        return None
    length = len(start["v"][0])
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    firsts = start["v"].combine_chunks()
    books = integer_parts(firsts.filter(pa.array([len(v) == length for v in firsts])), parts, scale)
    width = length // parts

    def totals(books: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for _, tree in trees(batches, vector, parts, scale):
                _, more, n = nearest(tree, books)
                sums, counts = sums + more, counts + n
            used = np.flatnonzero(counts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(used) + 1) * width, pa.int32()), pa.array(sums.reshape(-1, width)[used].ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts.ravel()[used]), lists], names=["entry", "n", "sums"])

        return run

    rows = usable(vectors, vector, length).select(vector)
    for _ in range(rounds):
        moved = rows.mapInArrow(totals(books), "entry long, n long, sums array<long>")
        moved = moved.groupBy("entry").agg(F.sum("n").alias("n"), *(F.sum(F.get("sums", F.lit(c))).alias(f"s{c}") for c in range(width)))
        found = moved.toArrow()  # a row for each entry at most
        used = np.asarray(found["entry"])
        books = books.reshape(-1, width).copy()
        books[used] = np.stack([np.asarray(found[f"s{c}"]) for c in range(width)], 1) // np.asarray(found["n"])[:, None]
        books = books.reshape(parts, -1, width)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray | None, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vectors`` with ``code`` in place of the vector, one byte for each part, and ``error``, its squared distance.

    Rows go whose vector is null, has null or non-finite components, or does not
    fit the codebooks; without codebooks no row is left. Repeated rows stay
    repeated; other columns named ``code`` or ``error`` are replaced.
    """
    rest = [c for c in vectors.columns if c not in (vector, "code", "error")]
    schema = vectors.select(*rest, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")).schema
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)
    if books.shape[1] > 256:
        raise ValueError("a code has one byte for each part, so a codebook has 256 entries at most")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tree in trees(batches, vector, len(books), scale):
            found, _, _ = nearest(tree, books)
            position = np.arange(len(books))[:, None]
            far = ((tree.points - books[position, found]) ** 2).sum(2)
            codes, errors = np.empty(found.shape, np.uint8), np.empty(found.shape, np.int64)
            codes[position, tree.order], errors[position, tree.order] = found, far
            code = pa.array([row.tobytes() for row in np.ascontiguousarray(codes.T)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), code, pa.array(errors.sum(0))], names=[*rest, "code", "error"]
            )

    return usable(vectors, vector, books.shape[0] * books.shape[2]).select(*rest, vector).mapInArrow(run, schema)
