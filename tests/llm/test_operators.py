"""Small made-up rows for the text operators, odd ones included."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barframe.llm import byte_pairs, jobs
from barframe.llm.html_text import extract_main_text
from barframe.llm.pii import assign_surrogates, iban_digits, luhn_digit, replace_personal_data
from barframe.llm.quality_model import fit_quality_model, score_quality
from barframe.llm.quality_rules import apply_quality_rules
from barframe.llm.secret_scan import find_secrets
from barframe.llm.url_trust import judge_urls

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def ranks(spark):
    return jobs.vocabulary(spark)


def test_tokens_match_tiktoken(spark, ranks):
    import tiktoken

    library = tiktoken.Encoding("t", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [None, "", "  a b \n\n", "the the unseenword thethe", "été 漢字 😀 it's 12345", "x" * 5_000, "<|endoftext|>", "a  b", " often" * 9 + " seldomly" + " often"]
    docs = spark.createDataFrame([*enumerate(texts), (3, texts[3])], DOCS)
    for table_words in (10**6, 3):
        rows = byte_pairs.encode(docs, ranks, table_words=table_words).withColumn("bytes", byte_pairs.decode(F.col("ids"), ranks)).collect()
        assert len(rows) == len(texts) + 1
        for row in rows:
            text = texts[row.doc_id] or ""
            assert row.ids == library.encode_ordinary(text) and bytes(row.bytes) == text.encode()
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_encoding_learns_nothing_from_the_texts_first(spark, ranks):
    docs = spark.createDataFrame([(1, "some unseenwords thethe")], DOCS)
    spark.sparkContext.setJobGroup("encode", "no job before the result is asked for")
    try:
        byte_pairs.encode(docs, ranks)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("encode")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_merged_words_match_tiktoken(ranks):
    import tiktoken

    library = tiktoken.Encoding("t", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    chosen = random.Random(3)
    words = ["".join(chosen.choices("aeinstth é漢😀-7", k=chosen.randint(1, 15))) for _ in range(3_000)]
    words = [word for word in words if word.encode() not in ranks]
    ids, counts = byte_pairs.merge_words(pa.array(words), byte_pairs.Merges.of(ranks))
    ends = counts.cumsum()
    assert [ids[e - n : e].tolist() for e, n in zip(ends, counts, strict=True)] == [library.encode_ordinary(w) for w in words]


def test_secrets(spark, ranks):
    # All credentials here are made up.
    texts = ["password=abcdefabcdef12 and token: short", "AKIAABCDEFGHIJKLMN é 0123456789abcdef", None, "", "k9Qz7LmX2vB8nR4tY6wPq1Zs words"]
    found = find_secrets(spark.createDataFrame([*enumerate(texts)], DOCS), ranks, byte_pairs.SPLIT_PATTERN)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in found.collect()}
    assert spans == {0: [("assign", 0, 23)], 1: [("access", 0, 18), ("hex", 21, 37)], 2: [], 3: [], 4: [("random", 0, 24)]}


def test_surrogates_keep_format_and_identity(spark):
    # All personal data here is made up.
    text = "Call +1 (386) 555-3733 or 386-555-3733, Mrs Anna Berg, ann@mail.example.com, 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, "Mrs ANNA BERG again"), (3, None), (4, ""), (1, text)], DOCS)
    rows = {r.doc_id: r for r in replace_personal_data(docs, key="k").collect()}
    new, other = rows[1].text, rows[2].text
    for value in ("555-3733", "Anna Berg", "ann@", "4111 1111"):
        assert value not in new
    assert len(rows[1].replaced) == 5 and rows[3].text is None and rows[4].text == ""
    name = re.search(r"Mrs (\w+ \w+),", new)[1]
    assert name.upper() in other
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new)[0].replace(" ", "")
    assert luhn_digit(card[:-1]) == card[-1]


def test_surrogates_are_distinct(spark):
    names = spark.range(3_000).select(F.lit("ssn").alias("kind"), F.lpad(F.col("id").cast("string"), 4, "1").alias("canonical"))
    found = assign_surrogates(names, "k").collect()
    originals = {r.canonical for r in found}
    assert len(found) == len(originals) == len({r.new for r in found}) and not originals & {r.new for r in found}


def test_surrogates_of_few_possible_values_end(spark):
    # All personal data here is made up.
    every = [f"{a}@{b}.de" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    found = assign_surrogates(spark.createDataFrame([("email", v) for v in every], "kind string, canonical string"), "k").collect()
    assert len({r.new for r in found}) == len(every) and not {r.new for r in found} & set(every)


def test_surrogates_cover_whole_names_and_keep_checksums(spark):
    # All personal data here is made up.
    text = "Herr Möller-Lindenau, Mr O'Hara's dog, +1 (386) 555-3733 or 386-555-3733, DE89 3704 0044 0532 0130 00."
    new = replace_personal_data(spark.createDataFrame([(1, text)], DOCS), key="k").first().text
    match = re.fullmatch(r"Herr (\w+), Mr (\w+)'s dog, \+1 \((\d{3})\) ([\d-]{8}) or (\d{3})-([\d-]{8}), (DE[\d ]+)\.", new)
    assert match and match[3] == match[5] and match[4] == match[6] and match[4] != "555-3733"
    iban = match[7].replace(" ", "")
    assert iban != "DE89370400440532013000" and iban_digits(iban) == iban[2:4]


def test_main_text_keeps_formulas(spark):
    formula = "<math><mi>A</mi><mo>=</mo><mi>π</mi><msup><mi>r</mi><mn>2</mn></msup></math>"
    page = f"<html><body><article><h1>Circles</h1><p>The area is {formula} for every circle.</p></article></body></html>"
    assert "The area is A=πr2 for every circle." in extract_main_text(spark.createDataFrame([(1, page)], "page_id long, html string")).first().text


def test_every_language_has_its_own_reference(spark):
    docs = [(i, f"w{i} " * 30 + f"v{i} " * 30, f"l{i}") for i in range(600)]
    rows = apply_quality_rules(spark.createDataFrame(docs, DOCS + ", lang string")).collect()
    assert len(rows) == 600 and all(r.word_distance < 1e-6 for r in rows)


def test_main_text(spark):
    article = "<h1>Title</h1><p>First &amp; long text,\n with words.</p><p>Second <b>part</b>.</p>"
    page = f"<html><nav><ul><li><a href=/a>Menu</a></li></ul></nav><article>{article}<div class='comments'><p>Nice.</p></div></article><footer>End</footer>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in extract_main_text(pages).collect()} == {1: "Title\nFirst & long text, with words.\nSecond part.", 2: "", 3: ""}


def test_url_rules_and_links(spark):
    link = lambda host: f'<a href="http://{host}/x">'
    pages = [
        (1, "http://A.bad.net/x?y", None), (2, "https://friend.test/p", link("a.bad.net")), (3, "http://x.example.net/en/1", ""),
        (4, "http://x.example.net/de/1", ""), (5, None, None), (6, "no url", None), (7, "http://plain.test#f", ""),
    ]
    got = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), spark.createDataFrame(jobs.URL_RULES, "rule string, verdict string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()}
    assert got == {
        1: ("a.bad.net", "/x", "net/", "block"), 2: ("friend.test", "/p", None, "block"), 3: ("x.example.net", "/en/1", "example.net/en/", "allow"),
        4: ("x.example.net", "/de/1", "net/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"), 7: ("plain.test", "", None, "allow"),
    }


def test_quality_model_on_held_out_rows(spark):
    pick = random.Random(4)
    words = [f"word{i}" for i in range(300)]

    def text(bad):
        return " ".join(pick.choice(words) for _ in range(60)) + (" rude rude nasty" if bad else "")

    docs = [(i, text(i % 4 == 0), "en") for i in range(800)] + [(900, None, None), (901, "", "en")]
    docs = spark.createDataFrame(docs, DOCS + ", lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, bad int")
    rows = score_quality(docs, fit_quality_model(docs, labels)).where("doc_id between 400 and 799").collect()
    assert sum(r.kept == (r.doc_id % 4 != 0) for r in rows) / len(rows) > 0.95
    assert score_quality(docs, fit_quality_model(docs, labels.limit(0))).where("kept").count() == 802


def test_quality_rules_count(spark):
    docs = [(1, "a b c x a b c\n# a\n# a", None), (2, None, "en"), (3, "", "en"), (4, "word " * 60, "en")]
    rows = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(docs, DOCS + ", lang string")).collect()}
    assert (rows[1].n_words, rows[1].word_chars, rows[1].n_symbols, rows[1].n_dup_lines, rows[1].n_repeat_words) == (11, 11, 2, 1, 6)
    assert rows[2].n_words == rows[3].n_words == 0 and rows[4].n_repeat_words == 60 and not any(r.kept for r in rows.values())
