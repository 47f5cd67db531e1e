"""Rule-based text quality: counts of words, symbols and repeats, and distance from the language's usual text.

A document's shares of character classes and of common words are compared with
those of all documents in its language by Jensen-Shannon distance. Very short
texts have no stable shares, so they are not judged by distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barframe.llm.expressions import let
from barframe.operators.joins import bounded_broadcast
from barframe.session import run_folder
from barframe.sources.store import stage

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
COMMON_WORDS = 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Words below which a document is not judged by distance, and the largest distances that are kept.
MIN_JUDGED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.5
POSITION_BITS = 28


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space. Splitting at one plain character is much faster than at a pattern."""
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice.

    Window hashes are sorted with their positions in the low bits, so that equal
    windows become neighbours.
    """
    low = 2**POSITION_BITS - 1

    def of(hashes: Column) -> Column:
        packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.lit(~low)).bitwiseOR(i.cast("long"))))

        def covered(ordered: Column) -> Column:
            high = lambda x: F.shiftright(x, POSITION_BITS)
            full = lambda x: F.get(hashes, x.bitwiseAND(F.lit(low)).cast("int"))
            same = lambda x, y: F.coalesce((high(x) == high(y)) & (full(x) == full(y)), F.lit(False))
            again = F.filter(ordered, lambda x, i: same(x, F.get(ordered, i - 1)) | same(x, F.get(ordered, i + 1)))
            starts = F.sort_array(F.transform(again, lambda x: x.bitwiseAND(F.lit(low))))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
                lambda state, at: F.struct(
                    (state["n"] + at + 3 - F.greatest(at, state["end"])).alias("n"), (at + 3).alias("end")
                ),
                lambda state: state["n"],
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(let(packed, covered))

    windows = F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )
    return let(windows, of)


def character_classes(text: Column) -> Column:
    """Number of small letters and spaces, capitals, digits, marks, and the remaining characters.

    Most of a text is of the first class, so the others are counted in what is left without it.
    """

    def of(rest: Column) -> Column:
        counts = [F.length(rest) - F.length(F.regexp_replace(rest, p, "")) for p in (r"\p{Lu}+", r"\p{N}+", r"[^\p{L}\p{N}\s]+")]
        others = F.length(rest) - sum(counts[1:], counts[0])
        return F.array(F.length(text) - F.length(rest), *counts, others).cast("array<double>")

    return let(F.regexp_replace(text, r"[\p{Ll}\x20]+", ""), of)


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms; null if either is empty."""
    total = lambda x: F.aggregate(x, F.lit(0.0), lambda a, b: a + b)
    shares = lambda x, n: F.transform(x, lambda v: v / n)

    def of(a: Column, b: Column) -> Column:
        part = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
        terms = F.zip_with(a, b, lambda x, y: part(x, (x + y) / 2) + part(y, (x + y) / 2))
        return F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0)))

    def shared(a: Column, b: Column) -> Column:
        return let(total(a), lambda n: let(total(b), lambda m: F.when((n > 0) & (m > 0), of(shares(a, n), shares(b, m)))))

    return let(p, lambda a: let(q, lambda b: shared(a, b)))


def language_references(docs: DataFrame, text: str, lang: str, common_words: int = COMMON_WORDS) -> DataFrame:
    """For each language that has words: character classes and most common words of all its documents."""
    parts = docs.select(F.coalesce(lang, F.lit("")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    classes = parts.select("lang", F.posexplode(character_classes(F.col("text"))).alias("k", "n"))
    spark = docs.sparkSession
    classes = stage(classes.groupBy("lang", "k").agg(F.sum("n").alias("n")), run_folder(spark, "character-classes"))
    words = parts.select("lang", F.explode(words_of(F.col("text"))).alias("word"))
    words = stage(words.groupBy("lang", "word").agg(F.count("*").cast("double").alias("n")), run_folder(spark, "word-counts"))

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = words.withColumn("place", F.row_number().over(order)).where(F.col("place") <= common_words)
    top = top.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "word", "n"))).alias("top"))
    sums = words.groupBy("lang").agg(F.sum("n").alias("words"))
    shape = classes.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("k", "n"))).alias("classes"))
    return shape.join(top, "lang").join(sums, "lang").select(
        "lang",
        F.col("classes.n").alias("reference_classes"),
        F.col("top.word").alias("common"),
        F.concat("top.n", F.array(F.col("words") - F.aggregate("top.n", F.lit(0.0), lambda a, b: a + b))).alias("reference_words"),
    )


def apply_quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """``docs`` without its text, with the counts, both distances, ``base_failed`` and ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` count over the whole text; null and empty texts count 0
    and fail. A null language is one of its own. Texts of fewer than
    ``MIN_JUDGED_WORDS`` words have null distances. Repeated rows stay repeated;
    columns of the added names are replaced.
    """
    added = {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"}
    added |= {"character_distance", "word_distance"}
    rest = [c for c in docs.columns if c != text and c not in added]
    whole = F.coalesce(text, F.lit(""))
    references = language_references(docs, text, lang)
    own = references.select(F.col("lang").alias("_lang"), F.struct(*references.columns[1:]).alias("_reference"))
    own = bounded_broadcast(stage(own, run_folder(docs.sparkSession, "language-references")))
    joined = docs.select(*rest, F.coalesce(lang, F.lit("")).alias("_own"), whole.alias("_text"))
    joined = joined.join(own, F.col("_own") == F.col("_lang"), "left")
    use = lambda name: F.col(f"_reference.{name}")
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def counts(words: Column) -> Column:
        def word_shares(common: Column) -> Column:
            def shares(found: Column) -> Column:
                each = F.transform(common, lambda _, k: F.size(found) - F.size(F.array_remove(found, (k + 1).cast("long"))))
                return F.concat(each, F.array(F.size(words) - F.size(found))).cast("array<double>")

            return let(F.array_remove(F.transform(words, lambda w: F.array_position(common, w)), F.lit(0).cast("long")), shares)

        judged = F.size(words) >= MIN_JUDGED_WORDS
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            repeated_words(words).alias("n_repeat_words"),
            F.when(judged, distance(character_classes(F.col("_text")), use("reference_classes"))).alias("character_distance"),
            F.when(judged, distance(let(use("common"), word_shares), use("reference_words"))).alias("word_distance"),
        )

    found = joined.select(
        *rest,
        let(words_of(F.col("_text")), counts).alias("_c"),
        F.length(F.regexp_replace("_text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
    ).select(*rest, "_c.*", "word_chars", "n_symbols", "n_dup_lines")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    usual = (F.coalesce("character_distance", F.lit(0.0)) <= MAX_CHARACTER_DISTANCE) & (
        F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE
    )
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & usual)
