"""Find secrets in texts: known forms, and random strings that a tokenizer cuts into many small pieces.

Words and names take few tokens for their length, as the vocabulary was made
from such text; random strings take many. Digests and identifiers of known
forms are random too, but no secrets, so the token test leaves them out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barframe.llm.words import runs

# Kinds of spans in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED, MIN_ACCESS = 12, 18

RANDOM = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal; UUIDs; plain numbers.
KNOWN = re.compile(
    r"(?:[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/_=-]+)"
)
CHARACTERS_PER_TOKEN = 2.0

SPANS = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)


def find_spans(text: str, count_tokens: Callable[[str], int], per_token: float) -> list[tuple[int, int, int]]:
    """Start, place of the kind in ``KINDS``, and end of every secret in a text, in order."""
    spans = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in RANDOM.finditer(text):
        if any(a < m.end() and m.start() < b for a, _, b in spans) or KNOWN.fullmatch(m[0]):
            continue
        if any(c.isdigit() for c in m[0]) and len(m[0]) < per_token * count_tokens(m[0]):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def scan(ranks: Broadcast, pattern: str, text: str, per_token: float) -> Callable:
    """Task function that adds ``secrets`` to each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        tokens = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={})
        count = lambda s: len(tokens.encode_ordinary(s))
        for batch in runs(batches, text):
            found = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(value or "", count, per_token)]
                for value in batch.column(text).to_pylist()
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "secrets"])

    return run


def find_secrets(
    docs: DataFrame, ranks: dict[bytes, int], pattern: str, text: str = "text", per_token: float = CHARACTERS_PER_TOKEN
) -> DataFrame:
    """``docs`` with ``secrets``: kind, start and end (in code points) of every secret in the whole text.

    ``ranks`` and ``pattern`` are a tiktoken vocabulary. Null and empty texts
    have none. Repeated rows stay repeated; a column named ``secrets`` is replaced.
    """
    docs = docs.drop("secrets")
    schema = T.StructType([*docs.schema, T.StructField("secrets", SPANS)])
    return docs.mapInArrow(scan(docs.sparkSession.sparkContext.broadcast(ranks), pattern, text, per_token), schema)
