"""Remove passages of lines that another document, or an earlier place in the same one, already has.

Every three consecutive lines with text form a window, and so does one line as
long as a passage. A window's first occurrence stays, in order of document id
and line; the lines that its later occurrences cover go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barframe.llm.expressions import let

WINDOW_LINES = 3
PASSAGE_WORDS = 50


def windows(text: Column, size: int, passage_words: int) -> Column:
    """Array of a text's windows: a 96-bit hash (``a``, ``b``) and the ``lines`` covered."""

    def window(lines: Column, at: list[Column]) -> Column:
        parts = [F.trim(F.get(lines, i)) for i in at]
        return F.struct(
            F.xxhash64(*parts).alias("a"), F.hash(F.lit(len(at)), *reversed(parts)).alias("b"), F.array(*at).alias("lines")
        )

    def of(lines: Column) -> Column:
        numbers = F.filter(F.sequence(F.lit(0), F.size(lines) - 1), lambda i: F.get(lines, i).rlike(r"\S"))

        def both(filled: Column) -> Column:
            starts = F.slice(filled, F.lit(1), F.greatest(F.size(filled) - (size - 1), F.lit(0)))
            several = F.transform(starts, lambda _, i: window(lines, [F.get(filled, i + k) for k in range(size)]))
            long = F.filter(
                filled,
                lambda i: (F.length(F.get(lines, i)) >= 2 * passage_words - 1)
                & (F.regexp_count(F.get(lines, i), F.lit(r"\S+")) >= passage_words),
            )
            return F.concat(several, F.transform(long, lambda i: window(lines, [i])))

        return let(numbers, both)

    return let(F.split(text, "\n"), of)


def drop_repeated_passages(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_lines: int = WINDOW_LINES,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """``docs`` with repeated passages cut from its text column, and ``n_removed``, the lines cut.

    Lines compare without the spaces around them, and lines without text are
    neither compared nor cut. Texts of fewer lines than a window, null and empty
    texts stay as they are, unless a single line is a passage. Rows that repeat
    an id and its text in full count as one document and get the same result.
    A column named ``n_removed`` is replaced.
    """
    same_text = F.xxhash64(text)
    found = docs.where(F.col(text).isNotNull()).select(
        F.struct(F.col(key).alias("key"), same_text.alias("same")).alias("doc"),
        F.explode(windows(F.col(text), window_lines, passage_words)).alias("w"),
    )
    found = found.select("w.a", "w.b", F.struct("doc", "w.lines").alias("place"))
    repeated = found.groupBy("a", "b").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    repeated = repeated.where(F.col("first") != F.col("last")).select("a", "b", "first")
    later = found.join(repeated, ["a", "b"]).where(F.col("place") != F.col("first"))
    covered = later.groupBy("place.doc").agg(F.array_distinct(F.flatten(F.collect_set("place.lines"))).alias("covered"))
    covered = covered.select(F.col("doc.key").alias("_key"), F.col("doc.same").alias("_same"), "covered")

    def rest(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "covered")
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    joined = docs.drop("n_removed").join(covered, F.col(key).eqNullSafe(F.col("_key")) & (same_text == F.col("_same")), "left")
    cut = F.when(F.col("covered").isNull(), F.col(text)).otherwise(let(F.split(text, "\n"), rest))
    return joined.select(
        *(cut.alias(c) if c == text else F.col(c) for c in docs.columns if c != "n_removed"),
        F.coalesce(F.size("covered"), F.lit(0)).alias("n_removed"),
    )
