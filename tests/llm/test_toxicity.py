"""Toxicity scores of made-up texts: unseen texts are told apart, odd rows get a score."""

import random

from barframe.llm.toxicity import fit_toxicity, score_toxicity, toxic_markers

SYLLABLES = ["ran", "tel", "mor", "is", "ven", "ka", "lo", "dri", "sun", "pe", "gar", "ti", "bel", "on", "fu", "hes"]
RUDE = ["zwurgel", "quabbo", "fnarkish"]  # made-up insults
DOCS = "doc_id long, text string, toxicity string, common string"


def made_up_texts(n, seed):
    """Every fourth text has a few insults, some with an ending of their own."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices(SYLLABLES, k=draw.randint(1, 3)))
    rows = []
    for i in range(n):
        words = [word() for _ in range(draw.randint(30, 120))]
        if i % 4 == 0:
            for _ in range(4):
                words.insert(draw.randrange(len(words)), draw.choice(RUDE) + draw.choice(["", "", word()]))
        rows.append((seed * 10_000 + i, " ".join(words), "x", None))
    return rows


def test_unseen_texts_are_told_apart(spark):
    known, unseen = made_up_texts(600, 1), made_up_texts(400, 2)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, *_ in known] + [(-1, 1), (None, 1), (10_001, None)], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(known, DOCS), labels)
    odd = [(-1, None, "x", None), (-2, "", "x", None), (-3, "?! 123\n", "x", None), (None, "on", "x", None)]
    long = (-4, " ".join(text for i, text, *_ in unseen if i % 4) * 5, "x", None)
    rows = spark.createDataFrame([*unseen, unseen[0], *odd, long], DOCS).repartition(4)
    scored = score_toxicity(rows, model)
    assert scored.columns == ["doc_id", "common", "toxicity"]
    scores = [(r.doc_id, r.toxicity) for r in scored.collect()]
    assert len(scores) == 406 and all(0 <= s <= 1 for _, s in scores)
    assert len({s for i, s in scores if i == unseen[0][0]}) == 1
    by_id = dict(scores)
    right = [(by_id[i] >= 0.5) == (i % 4 == 0) for i, *_ in unseen]
    assert sum(right) >= 0.97 * len(right)
    assert all(by_id[i] < 0.5 for i in (-1, -2, -3, -4, None))


def test_copies_do_not_make_a_marker():
    draw = random.Random(4)
    ordinary = [[draw.choice(SYLLABLES) * 2 for _ in range(40)] for _ in range(300)]
    toxic = [[draw.choice(SYLLABLES) + draw.choice(SYLLABLES), "quabbo"] for _ in range(60)] + [["lonely", "copied", "words"]] * 30
    assert toxic_markers(toxic, ordinary) == ["quabbo"]


def test_no_model_without_both_classes(spark):
    docs = spark.createDataFrame(made_up_texts(8, 3), DOCS)
    labels = spark.createDataFrame([(30_001, 0)], "doc_id long, toxic int")
    assert fit_toxicity(docs, labels) is None
    assert fit_toxicity(docs.limit(0), labels.limit(0)) is None
    assert {r.toxicity for r in score_toxicity(docs, None).collect()} == {0.0}
