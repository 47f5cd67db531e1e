"""Similar documents against all pairs, over small made-up texts."""

import random
import re

from barframe.llm import near_duplicates as module
from barframe.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def expected(docs):
    sets = [shingles(text) for _, text in docs]
    root = list(range(len(docs)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 80 * (len(a) + len(sets[j]) - both):
                root[find(i)] = find(j)
    groups = {}
    for i in range(len(docs)):
        groups.setdefault(find(i), []).append(docs[i][0])
    return sorted(
        (
            (docs[i][0], len(sets[i]), min((x for x in groups[find(i)] if x is not None), default=None) if sets[i] else docs[i][0])
            for i in range(len(docs))
        ),
        key=str,
    )


def made_up(pick):
    docs, text = [], lambda n: [pick.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(n)]
    for _ in range(12):
        base = text(pick.choice([6, 12, 40, 90]))
        for _ in range(pick.randrange(1, 14)):
            copy = list(base)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = pick.choice("xyz")
            docs.append(" ".join(copy))
    passage = " ".join(text(30))
    docs += [passage + " " + " ".join(text(pick.randrange(12))) for _ in range(40)]
    pick.shuffle(docs)
    return list(enumerate(docs))


def result(spark, docs):
    return sorted(map(tuple, near_duplicates(spark.createDataFrame(docs, "doc_id long, text string")).collect()), key=str)


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE", 7)
    docs = made_up(random.Random(11))
    docs += [(900, None), (901, ""), (902, " \t\n"), (903, "One two"), (904, "one  TWO"), (905, "é"), (None, "one two"), (3, docs[3][1])]
    docs += [(906, "long " * 30_000 + "end of it all"), (907, "long " * 31_000 + "end of it all")]
    assert result(spark, docs) == expected(docs)


def test_empty_table(spark):
    assert result(spark, []) == []


def test_near_misses_are_not_listed_as_pairs(spark, monkeypatch):
    pick, sizes = random.Random(5), []

    def stage(df, path, write=module.stage):
        written = write(df, path)
        sizes.append(written.count())
        return written

    monkeypatch.setattr(module, "stage", stage)
    base, docs = [f"w{i}" for i in range(132)], []
    for i in range(300):
        copy = list(base)
        for k in range(2):
            copy[pick.randrange(4, 128)] = f"x{i}.{k}"
        docs.append((i, " ".join(copy)))
    assert result(spark, docs) == expected(docs)
    # A text has 26 shingles under which it may meet others; there are 44,850 pairs.
    assert max(sizes) <= 300 * 26
