"""Repeated passages against a plain-Python count over small made-up texts."""

import random

from barframe.llm.line_dedup import drop_repeated_passages

SCHEMA = "doc_id long, text string, lang string"


def expected(rows, size=3, passage_words=50):
    first, covered = {}, {}
    docs = sorted({(i, t) for i, t, _ in rows if t is not None}, key=lambda r: (r[0] is not None, r[0] or 0))
    for doc in docs:
        lines = doc[1].split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        spans = [filled[i : i + size] for i in range(len(filled) - size + 1)]
        spans += [[i] for i in filled if len(lines[i].split()) >= passage_words]
        for span in sorted(spans):
            window = tuple(lines[i].strip(" ") for i in span)
            if first.setdefault(window, (doc, span)) != (doc, span):
                covered.setdefault(doc, set()).update(span)
    out = []
    for i, text, lang in rows:
        gone = covered.get((i, text), set())
        kept = text if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
        out.append((i, kept, lang, len(gone)))
    return sorted(out, key=str)


def result(spark, rows, **options):
    return sorted(map(tuple, drop_repeated_passages(spark.createDataFrame(rows, SCHEMA), **options).collect()), key=str)


def test_matches_plain_count(spark):
    pick = random.Random(3)
    rows = [(i, "\n".join(pick.choice("abcd ") for _ in range(pick.randrange(9))), "en") for i in range(60)]
    assert result(spark, rows) == expected(rows)


def test_odd_rows(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    rows = [
        (1, "a\nb\nc\nd", "en"),
        (1, "a\nb\nc\nd", "en"),  # a repeated row: one document
        (2, "x\na\n\n b \nc\ny", None),  # blank lines and outer spaces do not hide a passage
        (3, None, "en"),
        (4, "", "en"),
        (None, "q\n" + passage, "en"),
        (5, passage + "\nz", "en"),
        (6, "a\nb", "en"),
    ]
    got = result(spark, rows)
    assert got == expected(rows)
    assert (2, "x\n\ny", None, 3) in got and (5, "z", "en", 1) in got


def test_empty_table_and_clashing_column(spark):
    docs = spark.createDataFrame([], SCHEMA + ", n_removed string")
    out = drop_repeated_passages(docs)
    assert out.columns == ["doc_id", "text", "lang", "n_removed"] and out.count() == 0
