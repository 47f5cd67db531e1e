"""Score texts for toxicity by compression: toxic text shrinks more with a dictionary made from toxic text.

Two zstandard dictionaries share what ordinary text has in common. One of them
also ends in the word beginnings that toxic text has and ordinary text lacks.
Every window of a text is compressed with both; the windows that gain most from
the second one, against thresholds calibrated on other labelled texts, give the
score. A text's repeated words are compressed once, so that repeating a harmless
word does not add up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barframe.llm.boosting import sigmoid
from barframe.llm.quality_model import fit_logistic
from barframe.llm.words import runs

# Bounds on the labelled texts that the model is fitted on; longer texts than LONGEST characters are only scored.
TOXIC, ORDINARY, LONGEST = 2_500, 4_000, 50_000
DICTIONARY_BYTES = 1 << 16
WINDOW_BYTES = 48
LEVEL = 13
WORD = re.compile(r"[^\W\d_]+")
# Lengths of word beginnings, the share of toxic texts that has one, and how sure its excess must be (standard errors).
BEGINNINGS = range(4, 9)
LEAST_SHARE, DOUBT = 0.02, 3.0
MARKER_BYTES = 4096


def distinct_words(text: str | None) -> list[str]:
    return list(dict.fromkeys(WORD.findall((text or "").lower())))


def beginnings(word: str) -> list[str]:
    return [word[:k] for k in BEGINNINGS if len(word) >= k]


def toxic_markers(toxic: list[list[str]], ordinary: list[list[str]]) -> list[str]:
    """Beginnings of words that clearly more toxic than ordinary texts have, the most frequent first.

    What counts is after how many different words a beginning occurs: in copies
    of one text that is always the same word. Of the beginnings of one word the
    strongest stands for all.
    """
    least = LEAST_SHARE * len(toxic)
    texts_with = Counter(b for words in toxic for b in {b for w in words for b in beginnings(w)})
    frequent = {b for b, n in texts_with.items() if n >= least}
    after = [{(b, before) for words in texts for before, w in zip(["", *words], words) for b in beginnings(w) if b in frequent} for texts in (toxic, ordinary)]
    counts = [Counter(b for b, _ in pairs) for pairs in after]
    strength = {}
    for beginning, n in counts[0].items():
        x, y = n + 0.5, counts[1][beginning] + 0.5
        ratio = math.log(x / len(toxic)) - math.log(y / len(ordinary)) - DOUBT * math.sqrt(1 / x + 1 / y)
        if n >= least and ratio > 0.5:
            strength[beginning] = ratio * math.sqrt(x)
    chosen = Counter()
    for words in toxic:
        chosen.update({max(known, key=lambda b: (strength[b], b)) for w in words if (known := [b for b in beginnings(w) if b in strength])})
    return [b for b, n in chosen.most_common() if n >= least]


def train_dictionaries(toxic: list[list[str]], ordinary: list[list[str]]) -> tuple[bytes, bytes]:
    """The dictionaries of ordinary and of toxic text; they differ in their last bytes only."""
    samples = [" ".join(words[i : i + 60]).encode() for words in ordinary for i in range(0, len(words), 60)]
    markers = b""
    for marker in toxic_markers(toxic, ordinary):
        if len(markers) + len(marker.encode()) < MARKER_BYTES:
            markers = b" " + marker.encode() + markers  # the nearest ones are the cheapest to refer to
    try:
        shared = zstandard.train_dictionary(DICTIONARY_BYTES, samples[:20_000], level=3).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: take it as it is
        shared = b"".join(samples)[-DICTIONARY_BYTES:].ljust(2 * MARKER_BYTES)
    shared = shared[: len(shared) - len(markers)]
    return shared + bytes(len(markers)), shared + markers


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(dictionary)
    settings = zstandard.ZstdCompressionParameters.from_level(
        LEVEL, source_size=256, dict_size=len(dictionary), min_match=3, write_content_size=0, write_dict_id=0
    )
    content.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=settings)


class Gains:
    """How many bytes the windows of a text save with the toxic dictionary."""

    def __init__(self, dictionaries: tuple[bytes, bytes]):
        self.ordinary, self.toxic = (compressor(d).compress for d in dictionaries)

    def of(self, words: list[str]) -> list[float]:
        """The three largest savings, and the number of windows on a log scale."""
        found, window, size = [0, 0, 0], [], 0
        for word in (w.encode() for w in words):
            window.append(word)
            size += len(word) + 1
            if size >= WINDOW_BYTES:
                found.append(self.saved(window))
                window, size = [], 0
        if window:
            found.append(self.saved(window))
        return [*sorted(found)[:-4:-1], math.log(len(found))]

    def saved(self, window: list[bytes]) -> int:
        data = b" " + b" ".join(window)
        return len(self.ordinary(data)) - len(self.toxic(data))


@dataclass
class ToxicityModel:
    """Both dictionaries, and the weights that turn savings into a probability."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: int = TOXIC, ordinary: int = ORDINARY
) -> ToxicityModel | None:
    """Fit on at most about ``toxic`` and ``ordinary`` labelled texts, chosen by the hash of their id.

    ``labels`` has the key and ``toxic`` (0 or 1); a document with several
    labels is toxic if one says so. Two thirds of the texts make the
    dictionaries, the others calibrate the score. Null if a class has fewer
    than three texts.
    """
    labels = labels.where(F.col(key).isNotNull() & F.col("toxic").isNotNull()).groupBy(key).agg(F.max("toxic").alias("_toxic"))
    sizes = dict(labels.groupBy("_toxic").count().collect())
    place = F.pmod(F.xxhash64(F.col(key), F.lit("toxicity")), F.lit(1_000_000))
    share = F.when(F.col("_toxic") == 1, toxic / max(sizes.get(1, 0), 1)).otherwise(ordinary / max(sizes.get(0, 0), 1))
    some = labels.where(place < 1_000_000 * share)
    rows = docs.select(key, text).where(F.length(text) <= LONGEST).join(F.broadcast(some), key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, text):
            words = [" ".join(distinct_words(t)) for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("at"), batch.column("_toxic"), pa.array(words, pa.string())], names=["at", "toxic", "words"])

    kept = rows.select(text, "_toxic", place.alias("at")).mapInArrow(run, f"at long, toxic {labels.schema['_toxic'].dataType.simpleString()}, words string")
    # Copies would make their words look common; order keeps the fit the same from run to run.
    found = sorted({(r["words"], r["toxic"], r["at"]) for r in kept.toArrow().to_pylist()}, key=lambda r: (r[2], r[0], r[1]))
    texts = [[r[0].split() for r in found if r[1] == k] for k in (0, 1)]
    if min(map(len, texts)) < 3:
        return None
    dictionaries = train_dictionaries(*([t for i, t in enumerate(texts[k]) if i % 3] for k in (1, 0)))
    gains = Gains(dictionaries)
    held = [[gains.of(t) for t in texts[k][::3]] for k in (0, 1)]
    return ToxicityModel(dictionaries, fit_logistic(np.array(held[0] + held[1], float), np.repeat([0, 1], [len(held[0]), len(held[1])])))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``toxicity``, the probability that the whole text is toxic.

    Null and empty texts have no window and get the lowest savings. Without a
    model every score is 0. Repeated rows stay repeated; another column named
    ``toxicity`` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text, "toxicity")]
    if model is None:
        return docs.select(*rest, F.lit(0.0).alias("toxicity"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = Gains(shared.value.dictionaries)
        for batch in runs(batches, text):
            found = np.array([[*gains.of(distinct_words(t)), 1.0] for t in batch.column(text).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(sigmoid(found @ shared.value.weights))], names=[*rest, "toxicity"]
            )

    return docs.select(*rest, text).mapInArrow(run, docs.select(*rest, F.lit(0.0).alias("toxicity")).schema)
