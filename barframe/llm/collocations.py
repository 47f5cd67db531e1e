"""Phrases whose words occur together far more often than each on its own.

Texts become a weighted graph: its edges are the longest phrases that are
counted, its nodes what two neighbouring edges share. Only edges are counted
where texts are read. How often a node occurs follows from the edges that leave
it, plus the pieces that end in it; in the same way words follow from nodes.
Edges and nodes travel as 64-bit hashes, rare ones are gone after one shuffle,
and only frequent phrases are read again as text. A node through which most of
the flow goes along one edge is compacted into that longer phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barframe.llm.words import BASE, BYTE_VALUES, INVERSE, LOWER, mix, powers, runs
from barframe.session import run_folder
from barframe.sources.store import stage

LONGEST = 3
LEAST = 10
TOP = 2000
# A phrase goes if a longer one has at least this share of its occurrences.
COVERED_PERCENT = 50
GAPS = np.isin(np.arange(256), list(b" \t.,;:!?\n\v\f\r"))
BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
STEP = np.uint64(0x9FB21C651E98DF25)
# Nodes are counted in this many hashed buckets to find the very common ones, which are dealt out to several tasks.
BUCKET_BITS = 16
SPREAD = 32
# Bits of the filter that picks the phrases to read again; it is sent to every task.
FILTER_BITS = 1 << 27
UNKNOWN = "und"


@dataclass
class Pieces:
    """The words of a run of texts: lower-case bytes, where each word lies in them, its hash, row and piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    row: np.ndarray
    piece: np.ndarray

    def phrases(self, size: int, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every phrase of ``size`` words inside a piece, and its first word; ``seed`` has a number for each row."""
        n = max(len(self.words) - size + 1, 0)
        total = seed[self.row[:n]] + np.uint64(size)
        for k in range(size):
            total = total * STEP + self.words[k : k + n]
        at = np.flatnonzero(self.piece[:n] == self.piece[size - 1 :]) if n else np.empty(0, np.int64)
        return mix(total[at]), at


def read_pieces(texts: pa.Array) -> Pieces:
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = LOWER[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    offsets = offsets - offsets[0]
    edge = np.zeros(len(data) + 1, np.int64)
    edge[:-1] = BREAKS[data]
    np.add.at(edge, offsets, 1)
    inside = np.append(~GAPS[data], False)
    before = np.append(False, inside[:-1])
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts, ends = np.flatnonzero(inside & (~before | border)), np.flatnonzero(before & (~inside | border))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data))))
    hashes = mix((sums[ends] - sums[starts]) * powers(INVERSE, len(data) + 1)[starts])
    return Pieces(data, starts, ends, hashes, np.searchsorted(offsets, starts, "right") - 1, np.cumsum(edge)[starts])


def totals(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of one row of each, and their sums of ``n``."""
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.append(True, keys[order][1:] != keys[order][:-1])) if len(keys) else order
    return keys[order][new], order[new], np.add.reduceat(n[order], new) if len(keys) else n


def seeds(batch: pa.RecordBatch) -> np.ndarray:
    return np.asarray(batch.column("seed")).view(np.uint64)


def count_nodes(text: str, longest: int) -> Callable:
    """Task function: the buckets that hold far more of the task's nodes than others do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in runs(batches, text):
            nodes, _ = read_pieces(batch.column(text)).phrases(longest - 1, seeds(batch))
            counts += np.bincount((nodes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), minlength=len(counts))
        top = np.flatnonzero(counts > 8 * counts.mean() + 20)
        yield pa.RecordBatch.from_arrays([pa.array(top), pa.array(counts[top])], names=["bucket", "n"])

    return run


def count_edges(text: str, longest: int, hot: np.ndarray) -> Callable:
    """Task function: occurrences of edges by node, and of all phrases shorter than a node (``edge`` is null).

    A node at the end of a piece has an edge of its own that leads nowhere.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, text):
            pieces, seed = read_pieces(batch.column(text)), seeds(batch)
            nodes, at = pieces.phrases(longest - 1, seed)
            edges = nodes ^ np.uint64(1)
            longer, first = pieces.phrases(longest, seed)
            edges[np.searchsorted(at, first)] = longer
            edges, place, n = totals(edges, np.ones(len(edges), np.int64))
            going_on, nodes, at = at, nodes[place], at[place]
            is_hot = hot[(nodes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)]
            spread = np.where(is_hot, 1 + (edges % np.uint64(SPREAD)).astype(np.int32), 0).astype(np.int32)
            found = [(nodes, edges, spread, n)]
            # Shorter phrases: what flows on into the next longer ones, and the pieces that end in them.
            for size in range(longest - 2, -1, -1):
                keys, starts = pieces.phrases(size, seed) if size else (seed[pieces.row], np.arange(len(pieces.words)))
                ending = np.ones(len(keys), bool)
                ending[np.searchsorted(starts, going_on)] = False
                flow = np.append(keys[np.searchsorted(starts, at)], keys[ending])
                sums, place, n = totals(flow, np.append(n, np.ones(ending.sum(), np.int64)))
                at, going_on = np.append(at, starts[ending])[place], starts
                found.append((sums, None, np.zeros(len(sums), np.int32), n))
            signed = lambda x: pa.array(x.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    signed(np.concatenate([f[0] for f in found])),
                    pa.concat_arrays([pa.nulls(len(f[0]), pa.int64()) if f[1] is None else signed(f[1]) for f in found]),
                    pa.array(np.concatenate([f[2] for f in found])),
                    pa.array(np.concatenate([f[3] for f in found])),
                ],
                names=["node", "edge", "spread", "n"],
            )

    return run


def frequent_hashes(docs: DataFrame, text: str, longest: int, least: int) -> DataFrame:
    """``hash`` and ``n`` of all phrases of up to ``longest`` words with at least ``least`` occurrences.

    Phrases of no word are there too: a language's seed with its number of words.
    """
    buckets = docs.mapInArrow(count_nodes(text, longest), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    hot = np.zeros(1 << BUCKET_BITS, bool)
    hot[np.asarray(buckets["bucket"])] = True
    rows = docs.mapInArrow(count_edges(text, longest, hot), "node long, edge long, spread int, n long")
    # A node's edges arrive in one place, so one aggregate gives both their counts and the node's.
    rows = rows.repartition("node", "spread")
    both = F.when(F.col("edge").isNull(), F.array("edge")).otherwise(F.array("edge", F.lit(None).cast("long")))
    counts = rows.select("node", "spread", F.explode(both).alias("edge"), "n").groupBy("node", "spread", "edge").agg(F.sum("n").alias("n"))
    parts = counts.where((F.col("n") >= least) | (F.col("edge").isNull() & (F.col("spread") > 0)))
    parts = stage(parts.select(F.coalesce("edge", "node").alias("hash"), "n"), run_folder(docs.sparkSession, "phrase-counts"))
    return parts.groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def phrase_filter(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the hashes, 64 bits a number: no hash is missed, a few others may pass. Its size is bounded."""
    size = min(FILTER_BITS, 1 << max((16 * hashes.count()).bit_length(), 10))
    place = F.pmod("hash", F.lit(size))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    found = hashes.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(size // 64, np.int64)
    bits[np.asarray(found["at"])] = np.asarray(found["bits"])
    return bits


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes & np.uint64(64 * len(bits) - 1)).astype(np.int64)
    return (bits[place >> 6] >> (place & 63)) & 1 == 1


def spell(text: str, longest: int, bits) -> Callable:
    """Task function: the text of every phrase that passes the filter, once for each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.empty(0, np.uint64)
        for batch in runs(batches, text):
            pieces, seed = read_pieces(batch.column(text)), seeds(batch)
            for size in range(1, longest + 1):
                hashes, at = pieces.phrases(size, seed)
                hashes, first = np.unique(hashes, return_index=True)
                new = passes(bits.value, hashes)
                new[new] = ~np.isin(hashes[new], known, assume_unique=True)
                hashes, at = hashes[new], at[first[new]]
                known = np.concatenate([known, hashes])
                # Words and the single spaces between them, taken byte by byte.
                lengths = np.stack([pieces.ends[at + k] - pieces.starts[at + k] + 1 for k in range(size)], 1).ravel()
                begins = np.stack([pieces.starts[at + k] for k in range(size)], 1).ravel()
                last = np.cumsum(lengths)
                source = np.arange(last[-1] if len(last) else 0) - np.repeat(last - lengths - begins, lengths)
                letters = np.append(pieces.data, np.uint8(0x20))[np.minimum(source, len(pieces.data))]
                letters[last - 1] = 0x20
                bounds = np.append(0, last[size - 1 :: size])
                joined = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), batch.column("lang").take(pa.array(pieces.row[at])), joined.cast(pa.string())],
                    names=["hash", "lang", "phrase"],
                )

    return run


def mine_collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    longest: int = LONGEST,
    least: int = LEAST,
    top: int = TOP,
    covered: int = COVERED_PERCENT,
) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is the phrase's count, ``n`` the language's number of words. Cut in two,
    its parts occur ``l`` and ``r`` times; the score is a million times a * a over
    l * r at the weakest cut, of equal ones the first. Ties go to the larger
    count, then to the smaller phrase in byte order. A missing language counts
    as ``und``; null and empty texts have no words; repeated rows count again.
    """
    if longest < 2:
        raise ValueError("phrases have two words at least")
    spark = docs.sparkSession
    name = F.coalesce(lang, F.lit(UNKNOWN))
    rows = docs.select(F.col(text).alias("text"), name.alias("lang"), F.xxhash64(name, F.lit("language")).alias("seed"))
    counts = stage(frequent_hashes(rows, "text", longest, least), run_folder(spark, "frequent-phrases"))
    bits = spark.sparkContext.broadcast(phrase_filter(counts))
    spelled = rows.mapInArrow(spell("text", longest, bits), "hash long, lang string, phrase string")
    spelled = spelled.groupBy("hash").agg(F.min(F.struct("lang", "phrase")).alias("p")).select("hash", "p.lang", F.rtrim("p.phrase").alias("phrase"))
    phrases = stage(
        spelled.join(counts, "hash").select("lang", F.split("phrase", " ").alias("words"), "phrase", "n"), run_folder(spark, "phrases")
    )
    found = phrases.where(F.size("words") > 1)

    join = lambda words, start, size: F.array_join(F.slice(words, start, size), " ")
    inner = found.select(
        "lang",
        "n",
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(2), F.greatest(F.size("words") - 1, F.lit(2))),
                    lambda size: F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1))), lambda at: join("words", at, size)),
                )
            )
        ).alias("phrase"),
        F.size("words").alias("size"),
    ).where("size > 2")
    longer = inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    found = found.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n")))

    part = lambda side: phrases.select("lang", F.col("phrase").alias(f"{side}_words"), F.col("n").alias(side))
    cuts = found.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("l_words", join("words", F.lit(1), F.col("k"))).withColumn("r_words", join("words", F.col("k") + 1, F.size("words")))
    cuts = cuts.join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    exact = cuts.withColumn("over", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("under", wide("l") * wide("r"))
    scored = exact.select("lang", "phrase", F.struct(F.expr("over div under").alias("score"), "k", "a", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase").agg(F.min("cut").alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.select(F.col("hash").alias("seed"), F.col("n"))
    ranked = ranked.withColumn("seed", F.xxhash64("lang", F.lit("language"))).join(sizes, "seed")
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
