"""Find benchmark items in documents: windows of consecutive item words that a document contains.

A set join with a prefix filter. Every window is a set of short shingles, and a
document can only contain the window if it has the window's rarest shingle, so
only that one is looked up. Its place in the window fixes where the window would
begin; candidates that would leave the document fall away, and the others are
compared word by word. Rarity is counted over all documents.

The benchmark is taken in blocks of bounded size, each sent to every task. The
documents pass through the blocks one after the other and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barframe.llm.words import ALPHANUMERIC, Words, hash_words, runs

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Characters of benchmark text that one block holds.
BLOCK_CHARS = 20_000_000
FILTER_BITS = 22
HITS = T.ArrayType(
    T.StructType([T.StructField("item", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
)


@dataclass
class Windows:
    """The windows of a block of items: their words, and the shingle that stands for each."""

    items: list[str]
    item: np.ndarray
    first: np.ndarray
    length: np.ndarray
    words: np.ndarray
    keys: np.ndarray | None = None
    offset: np.ndarray | None = None


class Lookup:
    """Positions of hashes in a sorted array; a small filter spares most of the searches."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = keys
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[keys >> np.uint64(64 - FILTER_BITS)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``hashes`` are keys, and the first place of each among the keys."""
        maybe = np.flatnonzero(self.filter[hashes >> np.uint64(64 - FILTER_BITS)])
        place = np.searchsorted(self.keys, hashes[maybe])
        same = self.keys[np.minimum(place, len(self.keys) - 1)] == hashes[maybe] if len(self.keys) else maybe > len(hashes)
        return maybe[same], place[same]


def sizes_of(length: np.ndarray, shingle: int) -> list[int]:
    """Shingle sizes in use: shorter ones serve only items of fewer words."""
    return sorted({int(x) for x in np.minimum(np.unique(length), shingle)})


def item_windows(block: pa.Table, window: int) -> Windows:
    words = hash_words(block["text"].combine_chunks(), ALPHANUMERIC)
    length = np.minimum(words.counts, window)
    count = np.where(length > 0, words.counts - length + 1, 0)
    item = np.repeat(np.arange(len(block)), count)
    first = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count) + words.bounds[item]
    return Windows(block["item"].to_pylist(), item, first, length[item], words.hashes)


def shingle_table(windows: Windows, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, window and offset in the window of every shingle of every window."""
    out = []
    whole = Words(windows.words, np.zeros(len(windows.words), np.int64), np.array([0, len(windows.words)]))
    for size in sizes_of(windows.length, shingle):
        hashes, _ = whole.shingles(size)
        own = np.flatnonzero(np.minimum(windows.length, shingle) == size)
        for offset in range(int(windows.length[own].max()) - size + 1):
            at = own[windows.length[own] >= offset + size]
            out.append((hashes[windows.first[at] + offset], at, np.full(len(at), offset)))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def count_shingles(keys: np.ndarray, sizes: list[int], text: str) -> Callable:
    """Task function: how often each key occurs in the task's documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = Lookup(keys), np.zeros(len(keys), np.int64)
        for batch in runs(batches, text):
            words = hash_words(batch.column(text), ALPHANUMERIC)
            for size in sizes:
                counts += np.bincount(find(words.shingles(size)[0])[1], minlength=len(keys))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["key", "n"])

    return run


def with_rarest(docs: DataFrame, windows: Windows, shingle: int, text: str) -> Windows:
    """Pick each window's rarest shingle over all documents, and sort the windows by it."""
    hashes, window, offset = shingle_table(windows, shingle)
    keys = np.unique(hashes)
    counted = docs.select(text).mapInArrow(count_shingles(keys, sizes_of(windows.length, shingle), text), "key long, n long")
    found = counted.groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(keys), np.int64)
    counts[np.asarray(found["key"])] = np.asarray(found["n"])
    order = np.lexsort((hashes, counts[np.searchsorted(keys, hashes)], window))
    best = order[np.append(True, np.diff(window[order]) > 0)]
    best = best[np.argsort(hashes[best], kind="stable")]
    at = window[best]
    return Windows(
        windows.items, windows.item[at], windows.first[at], windows.length[at], windows.words, hashes[best], offset[best]
    )


def occurrences(words: Words, windows: Windows, find: Lookup, sizes: list[int]) -> tuple[np.ndarray, ...]:
    """Row, item, first word and end of every window that the documents contain."""
    found = [(np.empty(0, np.int64),) * 4]
    for size in sizes:
        hashes, position = words.shingles(size)
        at, low = find(hashes)
        count = np.searchsorted(windows.keys, hashes[at], "right") - low
        window = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
        start = np.repeat(position[at], count) - windows.offset[window]
        row = words.row[np.repeat(position[at], count)]
        length = windows.length[window]
        fits = (start >= words.bounds[row]) & (start + length <= words.bounds[row + 1])
        window, start, row, length = window[fits], start[fits], row[fits], length[fits]
        same = np.ones(len(window), bool)
        for k in range(int(length.max()) if len(length) else 0):
            inner = np.flatnonzero(same & (k < length))
            same[inner] = words.hashes[start[inner] + k] == windows.words[windows.first[window[inner]] + k]
        found.append((row[same], windows.item[window[same]], start[same], (start + length)[same]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def find_items(windows: Windows, shingle: int, text: str) -> Callable:
    """Task function that adds the block's hits to ``hits`` and counts the words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, sizes = Lookup(windows.keys), sizes_of(windows.length, shingle)
        for batch in runs(batches, text):
            words = hash_words(batch.column(text), ALPHANUMERIC)
            row, item, start, end = occurrences(words, windows, find, sizes)
            order = np.lexsort((start, item, row))
            row, item, start, end = row[order], item[order], start[order], end[order]
            opens = np.ones(len(row), bool)
            opens[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
            opened = np.flatnonzero(opens)
            closed = np.append(opened[1:], len(row))[: len(opened)] - 1
            hits = batch.column("hits").to_pylist()
            base = words.bounds[row[opened]]
            for r, i, a, b in zip(
                row[opened].tolist(), item[opened].tolist(), (start[opened] - base).tolist(), (end[closed] - base).tolist(), strict=True
            ):
                hits[r].append({"item": windows.items[i], "start": a, "end": b})
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= {"hits": pa.array(hits, batch.schema.field("hits").type), "n_words": pa.array(words.counts.astype(np.int64))}
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    return run


def covered_words(hits: Column) -> Column:
    """Number of words inside any hit."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def add(state: Column, hit: Column) -> Column:
        new = F.greatest(hit["end"] - F.greatest(hit["start"], state["end"]), F.lit(0))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["end"], hit["end"]).alias("end"))

    spans = F.array_sort(F.transform(hits, lambda h: F.struct(h["start"].alias("start"), h["end"].alias("end"))))
    return F.aggregate(spans, start, add, lambda state: state["n"])


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    shingle: int = SHINGLE_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``: the item, first word and end of every passage found.

    An item shorter than a window is one window; an item without words is never
    found. Null and empty texts have no words and no hits. Items that share an
    id count as one; an item without an id has the id ''. Repeated rows stay
    repeated, and columns named ``n_words`` or ``hits`` are replaced.
    """
    items = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("text"))
    items = items.where(F.length("text") > 0)
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars)
    rest = [c for c in docs.columns if c not in ("n_words", "hits")]
    plain = docs.select(*rest)
    found = plain.select("*", F.array().cast(HITS).alias("hits"), F.lit(0).cast("long").alias("n_words"))
    schema = found.schema
    for k in range(max(blocks, 1)):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(max(blocks, 1))) == k).toArrow()
        windows = item_windows(block, window)
        if len(windows.item):
            windows = with_rarest(plain, windows, shingle, text)
        else:
            windows.keys, windows.offset = np.empty(0, np.uint64), np.empty(0, np.int64)
        found = found.mapInArrow(find_items(windows, shingle, text), schema)
    return found
