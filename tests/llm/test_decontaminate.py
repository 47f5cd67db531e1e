"""Benchmark passages against a plain search over small made-up texts."""

import random
import re

import pytest

from barframe.llm.decontaminate import covered_words, find_benchmark_items

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, size=10):
    out = []
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            w = words(item_text)
            n = min(size, len(w))
            for window in {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if n else ():
                for k in range(len(own) - n + 1):
                    if tuple(own[k : k + n]) == window:
                        hit.update(range(k, k + n))
                        found.add(str(item))
        out.append((i, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_matches_plain_search(spark, block_chars):
    pick = random.Random(5)
    text = lambda n, letters: " ".join(pick.choice(letters) for _ in range(n))
    items = [(1, text(12, "abé")), (2, text(30, "ABC")), (3, "a"), (4, "b a"), (5, None), (6, ""), (7, "..."), (8, text(10, "xyz"))]
    docs = [(k, text(pick.randrange(60), "ABCé")) for k in range(40)]
    docs += [(50, "q " + items[7][1].upper() + ", r"), (51, None), (52, ""), (53, items[1][1]), (53, items[1][1]), (None, "b-a")]
    docs += [(54, "z " * 40_000 + items[7][1])]
    found = find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string"),
        block_chars=block_chars,
    )
    got = [(r.doc_id, r.n_words, r.n, sorted({h.item for h in r.hits})) for r in found.withColumn("n", covered_words(found.hits)).collect()]
    assert sorted(got, key=str) == expected(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], "doc_id long, text string, hits string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_items(docs, none).collect()] == [(1, "a b", [], 2)]
    assert find_benchmark_items(docs.limit(0), none).count() == 0
