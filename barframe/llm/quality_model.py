"""Score documents for quality by co-training two classifiers.

One sees only the words of the text, the other only the page's metadata and
layout: language, source, length, and shares of kinds of characters. Both learn
from labelled documents. In each round, each labels the unlabelled documents of
which it is sure, and the other learns from these too. Their calibrated scores
are then combined, and every document is scored.

The classifiers are fitted on bounded samples, ``labelled`` and ``unlabelled``
documents at most; scoring reads every document.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.llm.boosting import Trees, fit_trees, sigmoid
from barframe.llm.words import ALPHANUMERIC, hash_words, runs

WORD_BITS = 18
BLOCK_WORDS = 1 << 20
# The text view also sees how words begin, which covers forms of a word that no labelled document has.
STEM_BYTES = 5
LABELLED = 12_000
UNLABELLED = 6_000
ROUNDS = 3
FOLDS = 3
# A view labels a document for the other when its calibrated probability is this far from doubt.
SURE = 0.98
# Documents at least this likely to be bad are rejected.
REJECT = 0.5

CLASSES = ((0x41, 0x5A), (0x61, 0x7A), (0x30, 0x39), (0x80, 0xFF), (0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E), (0x0A, 0x0A))
CLASS_OF = np.full(256, len(CLASSES))
for _k, (_low, _high) in enumerate(CLASSES):
    CLASS_OF[_low : _high + 1] = _k


@dataclass
class Bags:
    """Distinct words and word beginnings of each document, as positions in a table of weights."""

    words: np.ndarray
    bounds: np.ndarray

    def blocks(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Runs of documents with a bounded number of words, so that what is computed for each word stays small."""
        cuts = np.unique(np.append(np.searchsorted(self.bounds, np.arange(0, self.bounds[-1], BLOCK_WORDS)), len(self.bounds) - 1))
        for first, end in itertools.pairwise(np.unique(np.append(0, cuts)).tolist()):
            bounds = self.bounds[first : end + 1]
            yield first, end, self.words[bounds[0] : bounds[-1]], bounds - bounds[0]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        found = np.zeros(len(self.bounds) - 1)
        for first, end, words, bounds in self.blocks():
            total = np.append(0, np.cumsum(weights[words]))
            found[first:end] = total[bounds[1:]] - total[bounds[:-1]]
        return found

    def sums(self, per_row: np.ndarray) -> np.ndarray:
        found = np.zeros(1 << WORD_BITS)
        for first, end, words, bounds in self.blocks():
            found += np.bincount(words, np.repeat(per_row[first:end], np.diff(bounds)), 1 << WORD_BITS)
        return found

    def take(self, rows: np.ndarray) -> Bags:
        lengths = np.diff(self.bounds)[rows]
        ends = np.cumsum(lengths)
        at = np.repeat((self.bounds[rows] - ends + lengths).astype(np.int32), lengths)
        at += np.arange(len(at), dtype=np.int32)
        return Bags(self.words[at], np.append(0, ends))


def views(batch: pa.RecordBatch, text: str, metadata: list[str]) -> tuple[Bags, np.ndarray]:
    """Both views of a run of documents: their words; metadata and layout."""
    texts = batch.column(text)
    words = hash_words(texts, ALPHANUMERIC)
    stems = hash_words(texts, ALPHANUMERIC, STEM_BYTES)
    hashes, row = np.append(words.hashes, ~stems.hashes), np.append(words.row, stems.row).astype(np.uint64)
    pairs = np.unique((row << np.uint64(WORD_BITS)) | (hashes >> np.uint64(64 - WORD_BITS)))
    rows = (pairs >> np.uint64(WORD_BITS)).astype(np.int64)
    bags = Bags((pairs & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), np.searchsorted(rows, np.arange(len(batch) + 1)))

    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    size = np.diff(offsets)
    kinds = len(CLASSES) + 1
    kind = np.bincount(np.repeat(np.arange(len(batch)), size) * kinds + CLASS_OF[data], minlength=len(batch) * kinds)
    count = np.maximum(words.counts, 1)
    layout = [
        np.log1p(size),
        size / count,
        np.diff(bags.bounds) / count,
        *(kind.reshape(-1, kinds) / np.maximum(size, 1)[:, None]).T,
    ]
    for name in metadata:
        column = batch.column(name)
        if pa.types.is_integer(column.type) or pa.types.is_floating(column.type):
            layout.append(np.nan_to_num(np.asarray(column.cast(pa.float64()).fill_null(-1))))
        else:
            layout.append(category(column))
    return bags, np.stack(layout, 1)


def category(column: pa.Array) -> np.ndarray:
    """A stable number between 0 and 1 for each value."""
    values = pc.dictionary_encode(column.cast(pa.string()).fill_null(""))
    numbers = np.array([zlib.crc32(v.encode()) / 2**32 for v in values.dictionary.to_pylist()])
    return numbers[np.asarray(values.indices)] if len(numbers) else np.zeros(len(column))


def fit_words(bags: Bags, y: np.ndarray, weight: np.ndarray, steps: int = 10, doubt: float = 2.5) -> np.ndarray:
    """Weights of words: their log-ratio between the classes, adjusted by a few steps of logistic regression.

    A ratio counts only as far as it exceeds ``doubt`` standard errors, so words
    of a few documents weigh nothing. The last weight is the constant.
    """
    total = [np.sum(weight * (y == k)) + 1 for k in (0, 1)]
    seen = [bags.sums(weight * (y == k)) + 0.5 for k in (0, 1)]
    ratio = np.log(seen[1] / total[1]) - np.log(seen[0] / total[0])
    ratio = np.sign(ratio) * np.maximum(0, np.abs(ratio) - doubt * np.sqrt(1 / seen[0] + 1 / seen[1]))
    w, speed, size = np.ones(len(ratio)), np.zeros(len(ratio)), np.zeros(len(ratio))
    constant = np.log(total[1] / total[0])
    for step in range(1, steps + 1):
        error = weight * (sigmoid(bags.dot(w * ratio) + constant) - y) / weight.sum()
        slope = bags.sums(error) * ratio + 0.02 * (w - 1) / len(y)
        constant -= 2 * error.sum()
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        w -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-9)
    return np.append(w * ratio, constant)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on a few columns by Newton steps; the last weight is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[-1, -1] = 1e-6
    for _ in range(30):
        p = sigmoid(x @ w)
        w += np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w


@dataclass
class QualityModel:
    """Word weights, trees over the metadata, and how to combine and calibrate their scores."""

    words: np.ndarray
    trees: list[Trees]
    combine: np.ndarray

    def scores(self, bags: Bags, layout: np.ndarray) -> np.ndarray:
        text = bags.dot(self.words[:-1]) + self.words[-1]
        return np.stack([text, np.mean([t.score(layout) for t in self.trees], 0)], 1)

    def probability(self, bags: Bags, layout: np.ndarray) -> np.ndarray:
        return sigmoid(np.column_stack([squash(self.scores(bags, layout)), np.ones(len(layout))]) @ self.combine)


def squash(scores: np.ndarray) -> np.ndarray:
    """Keep very large scores from outweighing the other view."""
    return 8 * np.tanh(scores / 8)


def co_train(bags: Bags, layout: np.ndarray, label: np.ndarray, rounds: int = ROUNDS, sure: float = SURE) -> QualityModel:
    """Fit both views; ``label`` is 1 for bad, 0 for good and -1 for unknown."""
    known, pool = np.flatnonzero(label >= 0), np.flatnonzero(label < 0)
    fold = np.arange(len(known)) % FOLDS
    lent = [np.full(len(pool), -1), np.full(len(pool), -1)]  # what each view learns from the other
    for _ in range(rounds):
        held, on_pool, models = np.zeros((len(known), 2)), np.zeros((len(pool), 2)), [[], []]
        for k in range(FOLDS):
            train, test = known[fold != k], known[fold == k]
            for view in (0, 1):
                extra = np.flatnonzero(lent[view] >= 0)
                rows = np.append(train, pool[extra])
                y = np.append(label[train], lent[view][extra])
                weight = np.append(np.ones(len(train)), np.full(len(extra), 0.5))
                if view == 0:
                    w = fit_words(bags.take(rows), y, weight)
                    score = lambda at, w=w: bags.take(at).dot(w[:-1]) + w[-1]
                    models[0].append(w)
                else:
                    trees = fit_trees(layout[rows], y, weight)
                    score = lambda at, trees=trees: trees.score(layout[at])
                    models[1].append(trees)
                held[fold == k, view] = score(test)
                on_pool[:, view] += score(pool) / FOLDS
        for view in (0, 1):
            calibrated = fit_logistic(squash(held[:, [view]]), label[known])
            p = sigmoid(squash(on_pool[:, view]) * calibrated[0] + calibrated[1])
            lent[1 - view] = np.where(p >= sure, 1, np.where(p <= 1 - sure, 0, -1))
    return QualityModel(np.mean(models[0], 0), models[1], fit_logistic(squash(held), label[known]))


def sample_views(text: str, metadata: list[str]) -> Callable:
    """Task function: both views and the label of each sampled document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, text):
            bags, layout = views(batch, text, metadata)
            words = pa.ListArray.from_arrays(pa.array(bags.bounds, pa.int32()), pa.array(bags.words, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("_label"), words, pa.array(list(layout), pa.list_(pa.float64()))], names=["label", "words", "layout"]
            )

    return run


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    metadata: tuple[str, ...] = ("lang", "source", "n_chars"),
    labelled: int = LABELLED,
    unlabelled: int = UNLABELLED,
) -> QualityModel | None:
    """Fit on samples of labelled and unlabelled documents, chosen by the hash of their id.

    ``labels`` has the key and ``bad`` (0 or 1); a document with several labels
    is bad if one says so. Null if the labels do not show both classes.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col("bad").isNotNull()).groupBy(key).agg(F.max("bad").alias("_label"))
    place = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000))
    shares = [min(1.0, most / max(table.count(), 1)) for most, table in ((labelled, labels), (unlabelled, docs.select(key)))]
    some = labels.where(place < int(1_000_000 * shares[0]))
    plain = docs.select(key, text, *[c for c in metadata if c in docs.columns])
    known = plain.join(F.broadcast(some), key)
    pool = plain.where(place < int(1_000_000 * shares[1]))
    pool = pool.join(labels.where(place < int(1_000_000 * shares[1])), key, "left_anti").withColumn("_label", F.lit(-1))
    rows = known.withColumn("_label", F.col("_label").cast("int")).unionByName(pool)
    columns = [c for c in metadata if c in docs.columns]
    sample = rows.mapInArrow(sample_views(text, columns), "label int, words array<int>, layout array<double>").toArrow()
    label, words = np.asarray(sample["label"]), sample["words"].combine_chunks()
    if len({*label.tolist()} - {-1}) < 2:
        return None
    bags = Bags(np.asarray(words.flatten()), np.append(0, np.cumsum(np.asarray(words.value_lengths(), np.int64))))
    layout = np.asarray(sample["layout"].combine_chunks().flatten()).reshape(len(label), -1)
    return co_train(bags, layout, label)


def score_quality(
    docs: DataFrame,
    model: QualityModel | None,
    text: str = "text",
    metadata: tuple[str, ...] = ("lang", "source", "n_chars"),
    reject: float = REJECT,
) -> DataFrame:
    """``docs`` with ``bad_score``, the probability that a document is bad, and ``kept``.

    Every document is scored over its whole text; null text counts as empty.
    Without a model nothing is rejected. Columns of the added names are replaced.
    """
    docs = docs.drop("bad_score", "kept")
    if model is None:
        return docs.withColumn("bad_score", F.lit(0.0)).withColumn("kept", F.lit(True))
    shared, columns = docs.sparkSession.sparkContext.broadcast(model), [c for c in metadata if c in docs.columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, text):
            score = shared.value.probability(*views(batch, text, columns))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "bad_score"])

    schema = docs.withColumn("bad_score", F.lit(0.0).cast("double")).schema
    return docs.mapInArrow(run, schema).withColumn("kept", F.col("bad_score") < reject)
