"""Byte-level BPE: texts to token ids and back, with the ranks of a public vocabulary.

The split pattern finds the words of a text. Each task takes the distinct words
of many documents together and applies the ranked merges to all of them at
once, one merge a word in every step. Texts never move between tasks, and no
task needs to know another's words.
"""

from __future__ import annotations

import base64
import itertools
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barframe.llm.expressions import let

# White space as Unicode defines it; Java's own \s covers ASCII only.
SPACE = r"\t-\r\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
NO_RANK = 2**31 - 1
# Bound on the words that a task takes together; one longer document is taken by itself.
TABLE_WORDS = 500_000
# Longer words are merged with a queue, whose time does not grow with the square of their length.
QUEUE_BYTES = 64


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: one base64 piece and its rank per line."""
    rows = spark.read.text(path).collect()
    return {base64.b64decode(piece): int(rank) for piece, rank in (r[0].split() for r in rows if r[0].strip())}


@dataclass
class Merges:
    """A vocabulary as arrays: ids of single bytes, and of every pair of pieces that makes a piece (``keys`` ascend)."""

    single: np.ndarray
    base: int
    keys: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Merges:
        base = max(ranks.values()) + 1
        pairs = {}
        for piece, rank in ranks.items():
            for cut in range(1, len(piece)):
                left, right = ranks.get(piece[:cut]), ranks.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * base + right] = rank
        keys = np.array(sorted(pairs), np.int64)
        single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        return cls(single, base, keys, np.array([pairs[k] for k in keys.tolist()], np.int64))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each joined pair; NO_RANK if it is no piece."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ids[at], NO_RANK)


def merge_words(words: pa.Array, merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one word after the other, and how many each has.

    In every step each word joins its leftmost pair of lowest rank; words without such a pair are done.
    """
    words = words.cast(pa.large_string())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    ids = merges.single[np.frombuffer(words.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]]
    word = np.repeat(np.arange(len(words)), np.diff(offsets))
    ranks = np.full(len(ids), NO_RANK, np.int64)
    inner = np.flatnonzero(word[1:] == word[:-1])
    ranks[inner] = merges.rank(ids[inner], ids[inner + 1])
    done = [(word[:0], ids[:0])]
    while len(ids):
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.append(starts, len(ids))))
        ended = lowest == NO_RANK
        done.append((word[ended], ids[ended]))
        word, ids, ranks, lowest = (x[~ended] for x in (word, ids, ranks, lowest))
        at = np.flatnonzero(ranks == lowest)
        at = at[np.append(True, word[at[1:]] != word[at[:-1]])[: len(at)]]
        ids[at] = ranks[at]
        kept = np.ones(len(ids), bool)
        kept[at + 1] = False
        word, ids, ranks = word[kept], ids[kept], ranks[kept]
        at -= np.arange(len(at))
        ranks[at] = NO_RANK
        for left in (at[at > 0] - 1, at[at + 1 < len(ids)]):
            left = left[word[left] == word[left + 1]]
            ranks[left] = merges.rank(ids[left], ids[left + 1])
    word, ids = (np.concatenate(x) for x in zip(*done, strict=True))
    return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


def whole_words(ranks: dict[bytes, int]) -> tuple[pa.Array, np.ndarray]:
    """The pieces that are texts by themselves, and their ids: a word equal to one has just that id."""
    # A piece that is cut inside a character changes when it is decoded and encoded again.
    texts = {piece.decode(errors="ignore"): rank for piece, rank in ranks.items() if piece.decode(errors="ignore").encode() == piece}
    return pa.array(list(texts), pa.string()), np.array(list(texts.values()), np.int64)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def encode_words(merges, ranks, table_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Task function that replaces ``words``, the words of each document, by ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        queue = None
        whole, whole_ids = whole_words(ranks.value)

        def encoded(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """All ids of distinct words, and where each word's begin and how many they are."""
            nonlocal queue
            found = np.asarray(pc.fill_null(pc.index_in(words, value_set=whole), -1), np.int64)
            long = np.asarray(pc.binary_length(words)) > QUEUE_BYTES
            short = np.flatnonzero((found < 0) & ~long)
            merged, counts = merge_words(words.take(pa.array(short)), merges.value)
            starts, lengths = found.copy(), np.ones(len(words), np.int64)
            starts[short], lengths[short] = len(whole_ids) + np.cumsum(counts) - counts, counts
            others, end = [], len(whole_ids) + len(merged)
            for i in np.flatnonzero(long).tolist():
                queue = queue or tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks.value, special_tokens={})
                ids = queue.encode_ordinary(words[i].as_py())
                starts[i], lengths[i] = end, len(ids)
                others += ids
                end += len(ids)
            return np.concatenate([whole_ids, merged, np.array(others, np.int64)]).astype(np.int32), starts, lengths

        for whole_batch in batches:
            counts = np.asarray(whole_batch.column("words").value_lengths(), np.int64)
            block = (np.cumsum(counts) - counts) // table_words
            bounds = [*np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)]).tolist(), len(block)]
            for first, end in itertools.pairwise(bounds):
                batch = whole_batch.slice(first, end - first)
                words = batch.column("words").flatten().dictionary_encode()
                place = np.asarray(words.indices, np.int64)
                values, starts, lengths = encoded(words.dictionary)
                sizes = lengths[place]
                ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts[first:end]))]
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values[ragged(starts[place], sizes)]))
                kept = [name for name in batch.schema.names if name != "words"]
                yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), ids], names=[*kept, "ids"])

    return run


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", table_words: int = TABLE_WORDS) -> DataFrame:
    """``docs`` with its text column replaced by ``ids``, the token ids of the whole text.

    A null or empty text has no ids. Rows keep their other columns; one named
    ``ids`` or ``words`` is replaced. Repeated rows stay repeated.
    """
    context = docs.sparkSession.sparkContext
    split = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(SPLIT_PATTERN), F.lit(0))
    rest = docs.select(*(c for c in docs.columns if c not in (text, "words", "ids")))
    schema = T.StructType([*rest.schema, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    run = encode_words(context.broadcast(Merges.of(ranks)), context.broadcast(ranks), table_words)
    return docs.select(*rest.columns, split.alias("words")).mapInArrow(run, schema)


def decode(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes of a text from its token ids: the pieces, one after the other."""
    pieces = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece.decode("latin-1")
    table = F.from_json(F.lit(json.dumps(pieces)), "array<string>")
    return let(
        table, lambda t: F.encode(F.array_join(F.transform(ids, lambda i: F.get(t, i)), ""), "ISO-8859-1")
    )
