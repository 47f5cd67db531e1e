"""Collocations of small made-up texts against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from barframe.llm.collocations import mine_collocations

DOCS = "text string, lang string, n long, phrase string"


def plain_collocations(rows, longest, least, top, covered):
    counts, found = {}, []
    for text, lang, *_ in rows:
        f = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            f.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        long = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        inside = Counter()
        for p, c in long.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i : i + k]] = max(inside[p[i : i + k]], c)
        kept = []
        for p, a in long.items():
            if 100 * inside[p] < covered * a:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize(("longest", "least"), [(3, 3), (2, 2), (4, 4)])
def test_matches_a_plain_count(spark, longest, least):
    draw = random.Random(longest)
    words = ["The", "the", "cat", "sat", "on", "mat", "Über", "über", "ÄRA", "x y", "it's", "日本", "a", "b\x00c"]
    passage = "one passage that, many texts share\tin full"
    rows = []
    for i in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(draw.randint(0, 40)))
        rows.append((text + draw.choice(["", passage, " of the"]), draw.choice(["en", "en", "de", None, "und"]), 1, "x"))
    rows += [rows[0]] * 5 + [(None, "en", 1, "x"), ("", None, None, None), (" \n ", "fr", 1, "x"), ("of the " * 3000, "en", 1, "x")]
    found = mine_collocations(spark.createDataFrame(rows, DOCS).repartition(5), longest=longest, least=least, top=40)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest, least, 40, 50)


def test_no_texts(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).collect() == []
