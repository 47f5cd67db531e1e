"""Near-duplicate documents: an exact join of their sets of five-word shingles by Jaccard similarity.

Documents with the same set form a class, and only classes are compared.

* Two similar sets share one of their first few shingles in any common order,
  so classes meet under these shingles. Shingles that very many documents have
  come last in the order, which keeps them out of the keys.
* Under each key, sizes and a bitmap of hashed shingles per class bound the
  overlap from above. Classes that may be similar, directly or over others,
  form a cluster, so a similar pair is never in two of them.
* Every class goes to its cluster once, with its text, where the sets decide.

Both steps work in tiles of bounded size and give links that hold a group
together, never all its pairs: a class that is reached is not looked for again.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.llm.components import connected_components
from barframe.llm.words import SPACED, hash_words, mix, runs
from barframe.operators.joins import bounded_broadcast
from barframe.session import run_folder
from barframe.sources.store import stage

SHINGLE_WORDS = 5
PERCENT = 80
# Shingles are counted in this many hashed buckets to tell the very common ones.
COUNT_BITS = 16
LEVEL_BITS = 6
# A bitmap has at least this many bits for each shingle of its set.
BITS_PER_SHINGLE = 2
# A block of a tile has about this many classes, or shingles where whole sets are compared.
TILE = 2_000
TILE_SHINGLES = 4_000_000


def shingle_sets(texts: pa.Array, size: int, levels: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of all rows, one row after the other, and where each row begins.

    A shingle's top bits are its level: 0, or more the more common it is. A text
    of fewer words is one shingle.
    """
    words = hash_words(texts, SPACED)
    hashes, at = words.shingles(size)
    found, rows = [hashes], [words.row[at]]
    for n in range(1, size):
        hashes, at = words.shingles(n)
        short = words.counts[words.row[at]] == n
        found.append(mix(hashes[short] + np.uint64(n)))
        rows.append(words.row[at[short]])
    values, row = np.concatenate(found), np.concatenate(rows)
    if levels is not None:
        low = np.uint64(64 - LEVEL_BITS)
        values = (levels[values >> np.uint64(64 - COUNT_BITS)] << low) | (values & np.uint64(2 ** int(low) - 1))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(texts) + 1))


def count_buckets(size: int, text: str) -> Callable:
    """Task function: the buckets that hold far more of the task's shingles than others do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in runs(batches, text):
            values, _ = shingle_sets(batch.column(text), size)
            counts += np.bincount((values >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
        top = np.flatnonzero(counts > 2 * counts.mean() + 20)
        yield pa.RecordBatch.from_arrays([pa.array(top), pa.array(counts[top])], names=["bucket", "n"])

    return run


def common_levels(docs: DataFrame, size: int, text: str) -> np.ndarray:
    """A level for each bucket of shingles: 0 for most, and more the more common its shingles are."""
    counted = docs.select(text).mapInArrow(count_buckets(size, text), "bucket long, n long")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << COUNT_BITS, np.uint64)
    levels[np.asarray(rows["bucket"])] = np.minimum(1 + 2 * np.log2(np.asarray(rows["n"])), 2**LEVEL_BITS - 1)
    return levels


def signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    sums = np.append(np.uint64(0), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D))))
    return mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def keyed(levels: np.ndarray, size: int, percent: int, key: str, text: str) -> Callable:
    """Task function: each document's set size, class, bitmap, and the shingles under which it must meet similar ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, text):
            values, bounds = shingle_sets(batch.column(text), size, levels)
            n = np.diff(bounds)
            length = np.where(n > 0, n + (-percent * n) // 100 + 1, 0)
            ends = np.cumsum(length)
            at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends + length, length)
            firsts = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), signed(values[at]))
            bits = pa.array([bitmap(values[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(key), batch.column("ref"), pa.array(n), signed(set_keys(values, bounds)), bits, firsts],
                names=["id", "ref", "n", "class", "bits", "firsts"],
            )

    return run


def bitmap(values: np.ndarray) -> bytes:
    """A set's shingles hashed to single bits; the number of bits is a power of two."""
    bits = max(64, 1 << int(BITS_PER_SHINGLE * len(values) - 1).bit_length())
    marks = np.zeros(bits, bool)
    marks[(values % np.uint64(bits)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def bitmaps(maps: list[bytes]) -> dict[int, np.ndarray]:
    """For each length of bitmap, a row for every bitmap of that length, and of twice that length folded in half."""
    length, found = np.array([len(x) for x in maps]), {}
    for size in np.unique(length).tolist():
        rows = np.zeros((len(maps), size), np.uint8)
        own, double = np.flatnonzero(length == size), np.flatnonzero(length == 2 * size)
        rows[own] = np.frombuffer(b"".join(maps[i] for i in own), np.uint8).reshape(-1, size)
        if len(double):
            halves = np.frombuffer(b"".join(maps[i] for i in double), np.uint8).reshape(-1, 2, size)
            rows[double] = halves[:, 0] | halves[:, 1]
        found[size] = rows.view(np.uint64)
    return found


def most_shared(n: int, bits: np.ndarray, others: np.ndarray, other_bits: np.ndarray) -> np.ndarray:
    """Upper bound on the shingles that a set shares with each of the others: those whose bit the other side lacks are not shared."""
    return np.minimum(
        n - np.bitwise_count(bits & ~other_bits).sum(1, dtype=np.int64),
        others - np.bitwise_count(other_bits & ~bits).sum(1, dtype=np.int64),
    )


def reached(sizes: np.ndarray, percent: int, similar: Callable) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows, in order of size, that connect all that ``similar(row, others)`` connects."""
    left, is_left = np.arange(len(sizes)), np.ones(len(sizes), bool)
    a, b, queue = [np.empty(0, np.int64)], [np.empty(0, np.int64)], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        i = queue.pop()
        low, high = np.searchsorted(sizes[left], [-(-percent * sizes[i] // 100), 100 * sizes[i] // percent + 1])
        if low == high:
            continue
        found = left[low:high][similar(i, left[low:high])]
        if len(found):
            a.append(np.full(len(found), i))
            b.append(found)
            queue.extend(found)
            is_left[found] = False
            left = left[is_left[left]]
    return np.concatenate(a), np.concatenate(b)


def link_tiles(batches: Iterator[pa.RecordBatch], compare: Callable) -> Iterator[pa.RecordBatch]:
    """Apply ``compare`` to whole tiles, which come one after the other; it gives links between the tile's rows."""

    def links(rows: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        classes, a, b = np.asarray(rows["class"]), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for first, end in itertools.pairwise(bounds.tolist()):
            x, y = compare(rows.slice(first, end - first))
            a.append(classes[first:end][x])
            b.append(classes[first:end][y])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    # The last tile so far may go on in the next batch.
    rest = []
    for batch in batches:
        rows = pa.concat_tables([*rest, pa.Table.from_batches([batch])])
        new = np.zeros(max(len(rows) - 1, 0), bool)
        for tile in (np.asarray(rows[c]) for c in ("group", "i", "j")):
            new |= tile[1:] != tile[:-1]
        bounds = np.append(0, np.flatnonzero(new) + 1)
        yield links(rows, bounds)
        rest = [rows.slice(bounds[-1])]
    for rows in rest:
        yield links(rows, np.array([0, len(rows)]))


def possible_links(percent: int) -> Callable:
    """Task function for tiles of bitmaps: links between classes that may be similar."""

    def compare(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(np.asarray(tile["n"]), kind="stable")
        n, maps = np.asarray(tile["n"])[order], tile["bits"].take(pa.array(order)).to_pylist()
        length, by_size = np.array([len(x) for x in maps]), bitmaps(maps)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            # Of similar sets, the larger one's bitmap is at most twice as long; the shorter length serves both.
            most = np.empty(len(others), np.int64)
            shorter = np.minimum(length[others], length[i])
            for size in np.unique(shorter).tolist():
                at = shorter == size
                most[at] = most_shared(n[i], by_size[size][i], n[others[at]], by_size[size][others[at]])
            return 100 * most >= percent * (n[i] + n[others] - most)

        a, b = reached(n, percent, similar)
        return order[a], order[b]

    return lambda batches: link_tiles(batches, compare)


def similar_links(percent: int, size: int) -> Callable:
    """Task function for tiles of texts: links between classes whose sets overlap enough."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in runs(batches, "text"):
            # Repeated rows of a class follow each other.
            names = np.stack([np.asarray(batch.column(c), np.int64) for c in ("group", "i", "j", "class")], 1)
            before = np.concatenate([names[:1] + 1 if last is None else last, names[:-1]])
            batch, last = batch.filter(pa.array((names != before).any(1))), names[-1:]
            values, bounds = shingle_sets(batch.column("text"), size)
            shingles = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("group", "i", "j", "class")), shingles], names=["group", "i", "j", "class", "set"])

    def compare(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        n = np.asarray(pc.list_value_length(tile["set"]), np.int64)
        order = np.argsort(n, kind="stable")
        n, bounds = n[order], np.append(0, np.cumsum(n[order]))
        distinct, places = np.unique(np.asarray(pc.list_flatten(tile["set"].take(pa.array(order)))), return_inverse=True)
        own = np.zeros(len(distinct), np.uint8)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            own[places[bounds[i] : bounds[i + 1]]] = 1
            first, end = others[0], others[-1] + 1
            if 4 * len(others) > end - first:
                found = own[places[bounds[first] : bounds[end]]]
                both = np.add.reduceat(found, bounds[first:end] - bounds[first], dtype=np.int64)[others - first]
            else:
                both = np.array([np.count_nonzero(own[places[bounds[k] : bounds[k + 1]]]) for k in others.tolist()])
            own[places[bounds[i] : bounds[i + 1]]] = 0
            return 100 * both >= percent * (n[i] + n[others] - both)

        a, b = reached(n, percent, similar)
        return order[a], order[b]

    return lambda batches: link_tiles(sets(batches), compare)


def link_groups(rows: DataFrame, weight: Column, limit: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (``a``, ``b``) that connect what ``compare`` connects within each ``group`` of classes.

    A group above the limit is cut into blocks. Only if these do not already
    connect it, every two of its blocks are compared as well.
    """
    spark = rows.sparkSession
    blocks = rows.groupBy("group").agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    dealt = rows.join(blocks, "group").withColumn("own", F.pmod(F.xxhash64("class", "group"), F.col("blocks")).cast("int"))
    tile = lambda rows, i, j: rows.select("group", i.alias("i"), j.alias("j"), "class")
    links = stage(compare(tile(dealt, F.col("own"), F.col("own"))), run_folder(spark, "links"))
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return links
    large = with_component(large, connected_components(links))
    parted = large.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    large = large.join(parted, "group", "left_semi").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    across = tile(large.where("own != other"), F.least("own", "other"), F.greatest("own", "other"))
    return stage(links.union(compare(across)), run_folder(spark, "links"))


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each class's component: itself when it has no link."""
    found = components.select(F.col("node").alias("class"), F.col("component"))
    return rows.join(found, "class", "left").withColumn("component", F.coalesce("component", "class"))


def shared_keys(keys: DataFrame, common: Column) -> DataFrame:
    """The rows of ``keys`` whose shingle several classes have, with ``low``, ``high``, ``n`` and ``mark`` of these classes.

    Rare shingles move to their task once; very common ones are summed up before they move.
    """
    of_classes = {
        "low": F.min("class"), "high": F.max("class"), "n": F.count("class"), "mark": F.bit_xor(F.xxhash64("class"))
    }
    same = Window.partitionBy("shingle")
    rare = keys.where(~common).select("class", "shingle", *(value.over(same).alias(name) for name, value in of_classes.items()))
    often = keys.where(common)
    sums = often.groupBy("shingle").agg(*(value.alias(name) for name, value in of_classes.items())).where("low != high")
    return rare.where("low != high").union(often.join(sums, "shingle").select(rare.columns))


def meeting(shared: DataFrame) -> DataFrame:
    """Classes and the shingles under which they meet: of shingles with the same classes, as in a passage, one stands for all."""
    chosen = shared.groupBy("low", "high", "n", "mark").agg(F.min("shingle").alias("shingle"))
    return shared.select("class", "shingle").join(chosen.select("shingle"), "shingle", "left_semi")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, percent: int = PERCENT
) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by similar texts.

    Null and empty texts have no shingles and are linked with nothing; texts of
    fewer words than a shingle are one shingle. Repeated rows stay repeated.
    Rows without an id take part in links, but never give a component its id.
    """
    spark = docs.sparkSession
    plain = docs.select(key, text)
    # Names a row's text when it is read again; only repeated rows share it.
    ref = F.xxhash64(key, text).alias("ref")
    levels = common_levels(plain, size, text)
    kind = plain.schema[key].dataType.simpleString()
    members = plain.select(key, text, ref).mapInArrow(
        keyed(levels, size, percent, key, text), f"id {kind}, ref long, n long, class long, bits binary, firsts array<long>"
    )
    members = stage(members, run_folder(spark, "shingle-keys"))
    classes = members.where("n > 0").select("class", "firsts").dropDuplicates(["class"])
    keys = classes.select("class", F.explode("firsts").alias("shingle"))
    common = F.shiftrightunsigned("shingle", 64 - LEVEL_BITS) > 0
    shared = stage(shared_keys(keys, common), run_folder(spark, "shared-keys"))
    met = stage(meeting(shared), run_folder(spark, "meeting-keys"))

    profiles = members.select("class", "ref", "n", "bits").join(met.select("class").distinct(), "class", "left_semi")
    profiles = profiles.groupBy("class").agg(F.min("ref").alias("ref"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    profiles = stage(profiles, run_folder(spark, "set-profiles"))
    texts = plain.select(ref, F.col(text).alias("text"))

    in_order = lambda rows: rows.repartition("group", "i", "j").sortWithinPartitions("group", "i", "j", "class")

    def by_bitmaps(tiles: DataFrame) -> DataFrame:
        rows = tiles.join(profiles.select("class", "n", "bits"), "class")
        return in_order(rows).mapInArrow(possible_links(percent), "a long, b long")

    def by_texts(tiles: DataFrame) -> DataFrame:
        refs = stage(tiles.join(profiles.select("class", "ref"), "class"), run_folder(spark, "cluster-tiles"))
        return in_order(texts.join(bounded_broadcast(refs), "ref").drop("ref")).mapInArrow(similar_links(percent, size), "a long, b long")

    possible = link_groups(met.select("class", F.col("shingle").alias("group")), F.lit(1), TILE, by_bitmaps)
    clusters = connected_components(possible).select(F.col("node").alias("class"), F.col("component").alias("group"))
    clusters = stage(clusters.join(profiles.select("class", "n"), "class"), run_folder(spark, "clusters"))
    components = connected_components(link_groups(clusters, F.col("n"), TILE_SHINGLES, by_texts))

    grouped = with_component(members.select("id", "n", "class"), components)
    least = grouped.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return grouped.join(least, "component", "left").select(
        "id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
