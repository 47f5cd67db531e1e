"""Replace personal data by surrogates: invented values of the same type and format.

A surrogate depends on a secret key and on the value's canonical form, so one
person's number or name gets one surrogate wherever and however it is written,
and no one without the key can tell it. All values of the corpus are checked
against each other: two values never share a surrogate, and no surrogate is a
value that occurs.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barframe.llm.words import runs
from barframe.session import run_folder
from barframe.sources.store import stage

TITLES = {"m": "Mr|Mister|Sir|Herr|Monsieur|Señor|Sr|Don|Господин", "f": "Mrs|Ms|Miss|Madam|Frau|Madame|Mme|Señora|Sra|Doña|Госпожа"}
# A name: a capital and letters, with further parts after hyphens or apostrophes (Lee-Marsh, O'Hara), but no final 's.
CAPITAL, LETTER = r"[^\W\d_a-zа-яß-ÿ]", r"[^\W\d_]"
NAME = rf"{CAPITAL}(?:{LETTER}+(?:[-'’]{CAPITAL}{LETTER}+)*|['’]{CAPITAL}{LETTER}+)"
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "card": r"(?<![\dA-Za-z])[2-6]\d{3}(?:[ -]?\d{4}){3}(?![\dA-Za-z])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "phone": r"(?<![\dA-Za-z])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}(?![\dA-Za-z])",
    "name_m": rf"(?<!\w)(?:{TITLES['m']})\.? ({NAME}(?: {NAME})?)",
    "name_f": rf"(?<!\w)(?:{TITLES['f']})\.? ({NAME}(?: {NAME})?)",
}
FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
# A text without a digit next to a mark, an at sign or a title has nothing to find.
HINT = re.compile(rf"@|\d[\d ().-]{{5}}|(?:{TITLES['m']}|{TITLES['f']})\.? ")

# Given names by script and gender; family names are composed of syllables.
GIVEN = {
    ("latin", "m"): "Adam Bruno Carlo David Emil Felix Hugo Ivan Jonas Karl Leo Martin Oscar Paul Simon Victor".split(),
    ("latin", "f"): "Ada Clara Diana Elena Flora Greta Helena Irene Julia Laura Maria Nina Olivia Paula Sofia Vera".split(),
    ("cyrillic", "m"): "Антон Борис Глеб Денис Егор Иван Кирилл Максим Олег Павел Роман Степан".split(),
    ("cyrillic", "f"): "Алла Вера Галина Дарья Елена Ирина Ксения Лидия Мария Нина Ольга Софья".split(),
}
SYLLABLES = {
    "latin": "ba bel cor dan del fer gar hal kan lam lin mar mon nor pel ran ros sal tam ver vin wel zan".split(),
    "cyrillic": "бар вол гор дан зар кор лав мар ров сал тер шин".split(),
}


def canonical(kind: str, value: str) -> str:
    """What stays of a value when its way of writing goes: numbers become digits, e-mail and names lower case."""
    if kind in ("phone", "card", "ssn"):
        digits = re.sub(r"\D", "", value)
        return digits[-10:] if kind == "phone" else digits  # a country code may be left out
    return value.replace(" ", "").upper() if kind == "iban" else value.lower()


def luhn_digit(digits: str) -> str:
    """The check digit that follows the given digits of a card number."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def iban_digits(iban: str) -> str:
    """The two check digits of an account number, whatever it has in their place."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in iban[4:] + iban[:2] + '00')) % 97:02d}"


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """An invented canonical value in place of another of the same kind, script and length.

    Later attempts make e-mail addresses and names longer, so that free ones never run out.
    """
    seed = hmac.new(key.encode(), f"{kind}\0{value}\0{attempt}".encode(), hashlib.sha512).digest()
    number = int.from_bytes(seed, "big")

    def take(n: int) -> int:
        nonlocal number
        if number < n:
            number = int.from_bytes(hashlib.sha512(seed + str(n).encode()).digest(), "big")
        number, rest = divmod(number, n)
        return rest

    if kind == "ip":
        return ".".join(str(1 + take(254)) for _ in range(4))
    if kind.startswith("name"):
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        family = "".join(SYLLABLES[script][take(len(SYLLABLES[script]))] for _ in range(4 + attempt // 2))
        return f"{GIVEN[script, kind[-1]][take(len(GIVEN[script, kind[-1]]))].lower()} {family}" if " " in value else family
    if kind == "email":
        value = "a" * (attempt // 2) + value
    fixed = {"iban": 2, "card": 1, "email": 0, "phone": 0, "ssn": 0}[kind]
    ending = value.rfind(".") if kind == "email" else len(value)
    out = [
        c if i < fixed or i >= ending else str(take(9) + 1) if c.isdigit() else chr((65 if c.isupper() else 97) + take(26)) if c.isalpha() else c
        for i, c in enumerate(value)
    ]
    if kind == "card" and luhn_digit(value[:-1]) == value[-1]:
        out[-1] = luhn_digit("".join(out[:-1]))
    if kind == "iban" and iban_digits(value) == value[2:4]:
        out[2:4] = iban_digits("".join(out))
    return "".join(out)


def written_like(value: str, new: str, kind: str) -> str:
    """The surrogate in the format of the value that it replaces: separators, spaces and capitals."""
    if kind.startswith("name"):
        return new.upper() if value.isupper() else new.title()
    if kind in ("phone", "card", "ssn", "iban"):
        size = sum(c.isalnum() for c in value)
        left = iter("".join(c for c in value if c.isalnum())[: size - len(new)] + new)
        return "".join(next(left) if c.isalnum() else c for c in value)
    if kind == "email" and len(value) == len(new):
        return "".join(n.upper() if c.isupper() else n for c, n in zip(value, new, strict=True))
    return new


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each piece of personal data, in order."""
    if not HINT.search(text):
        return []
    return [
        (*(m.span(m.lastgroup) if not m.lastgroup.startswith("name") else m.span(m.re.groupindex[m.lastgroup] + 1)), m.lastgroup)
        for m in FIND.finditer(text)
    ]


def detect(text: str) -> Callable:
    """Task function: the entities of each document that has any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs(batches, text):
            rows = [
                (i, same, start, end, kind, value[start:end], canonical(kind, value[start:end]))
                for i, same, value in zip(*(batch.column(c).to_pylist() for c in ("id", "same", text)), strict=True)
                for start, end, kind in find_entities(value or "")
            ]
            names = ["id", "same", "start", "end", "kind", "value", "canonical"]
            types = [batch.schema.field("id").type, pa.int64(), pa.int32(), pa.int32(), *[pa.string()] * 3]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return run


def drawing(key: str, attempt: int) -> Callable:
    """Column function: the surrogates of one attempt."""

    def draw(kind: pd.Series, value: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, k, v, attempt) for k, v in zip(kind, value, strict=True)], dtype=object)

    return F.pandas_udf(draw, "string")


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for every distinct ``kind`` and ``canonical`` value, all different and none a value itself.

    Of values that draw the same surrogate one keeps it; the others draw again.
    """
    spark = values.sparkSession
    values = stage(values.distinct(), run_folder(spark, "entities"))
    taken = values.select("kind", F.col("canonical").alias("new"))
    pending, done, attempt = values, None, 0
    while not pending.isEmpty():
        drawn = stage(pending.withColumn("new", drawing(key, attempt)("kind", "canonical")), run_folder(spark, "surrogates"))
        winners = drawn.groupBy("kind", "new").agg(F.min("canonical").alias("canonical")).join(taken, ["kind", "new"], "left_anti")
        winners = stage(winners.select("kind", "canonical", "new"), run_folder(spark, "surrogates"))
        done = winners if done is None else done.union(winners)
        taken = taken.union(winners.select("kind", "new"))
        pending = drawn.select("kind", "canonical").join(winners, ["kind", "canonical"], "left_anti")
        attempt += 1
    return values.select("kind", "canonical", F.lit("").alias("new")) if done is None else done


def replace_personal_data(docs: DataFrame, key: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with surrogates in its text, and ``replaced``: kind, start and end of each in the new text.

    ``key`` is the secret that decides the surrogates. Null and empty texts stay.
    Rows that repeat an id and text get the same result; a column named
    ``replaced`` is replaced.
    """
    spark = docs.sparkSession
    docs, same = docs.drop("replaced"), F.xxhash64(text)
    kind = docs.schema[id].dataType.simpleString()
    found = docs.select(F.col(id).alias("id"), same.alias("same"), text).mapInArrow(
        detect(text), f"id {kind}, same long, start int, end int, kind string, value string, canonical string"
    )
    found = stage(found, run_folder(spark, "personal-data"))
    new = assign_surrogates(found.select("kind", "canonical"), key)

    @F.pandas_udf("string")
    def written(value: pd.Series, new: pd.Series, kind: pd.Series) -> pd.Series:
        return pd.Series([written_like(v, n, k) for v, n, k in zip(value, new, kind, strict=True)], dtype=object)

    spans = found.join(new, ["kind", "canonical"]).withColumn("new", written("value", "new", "kind"))
    spans = spans.groupBy("id", "same").agg(F.array_sort(F.collect_set(F.struct("start", "end", "kind", "new"))).alias("spans"))
    spans = spans.select(F.col("id").alias("_id"), F.col("same").alias("_same"), "spans")
    joined = docs.join(spans, F.col(id).eqNullSafe(F.col("_id")) & (same == F.col("_same")), "left")

    start = F.struct(
        F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"), F.lit(0).alias("shift"),
        F.array().cast("array<struct<kind:string,start:int,end:int>>").alias("replaced"),
    )

    def put(state, span):
        begin = span["start"] + state["shift"]
        size = F.length(span["new"])
        return F.struct(
            F.concat(state["parts"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), span["new"])).alias("parts"),
            span["end"].alias("at"),
            (state["shift"] + size - span["end"] + span["start"]).alias("shift"),
            F.concat(state["replaced"], F.array(F.struct(span["kind"].alias("kind"), begin.alias("start"), (begin + size).alias("end")))).alias("replaced"),
        )

    def finish(state):
        rest = F.substring(text, state["at"] + 1, F.length(text))
        return F.struct(F.array_join(F.concat(state["parts"], F.array(rest)), "").alias("text"), state["replaced"].alias("replaced"))

    joined = joined.withColumn("_new", F.aggregate("spans", start, put, finish))
    none = F.array().cast(T.ArrayType(T.StructType.fromDDL("kind string, start int, end int")))
    return joined.select(
        *(F.coalesce("_new.text", text).alias(c) if c == text else F.col(c) for c in docs.columns),
        F.coalesce("_new.replaced", none).alias("replaced"),
    )
