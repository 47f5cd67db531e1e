"""Codes of small vectors against a plain loop over all parts and entries."""

import math
import random

import numpy as np
import pytest

from barframe.llm.vector_codes import build_tree, encode_vectors, fit_codebooks, nearest

COLUMNS = "vec_id long, embedding array<float>, label string, code string"


def plain_codes(rows, parts, entries, rounds):
    """Every part against every entry, in Python integers."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    choose = lambda p, part: min(range(len(books[p])), key=lambda e: (far(part, books[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for v in cut.values():
                groups.setdefault(choose(p, v[p]), []).append(v[p])
            for e, members in groups.items():
                books[p][e] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    codes = {i: [choose(p, part) for p, part in enumerate(v)] for i, v in cut.items()}
    return codes, {i: sum(far(part, books[p][codes[i][p]]) for p, part in enumerate(v)) for i, v in cut.items()}, books


@pytest.mark.parametrize(("n", "entries"), [(400, 16), (90, 11), (5, 64), (1, 4)])
def test_matches_a_plain_loop(spark, n, entries):
    draw = random.Random(n)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(7)]
    number = lambda x: float(np.float32(x))
    rows = [(i * 3, [number(x + draw.gauss(0, 0.1)) for x in draw.choice(centres)]) for i in range(n)]
    rows += [(3 * n + i, rows[0][1]) for i in range(n // 4)]  # copies of one vector
    odd = [(-5, None), (-4, [1.0] * 7 + [None]), (-3, [math.nan] * 8), (-2, [math.inf] * 8), (-1, [0.5] * 6)]
    table = [(i, v, None, "x") for i, v in rows + odd[:4]]
    vectors = spark.createDataFrame(table, COLUMNS).repartition(3)
    books = fit_codebooks(vectors, parts=4, entries=entries)
    codes, errors, expected = plain_codes(rows, 4, entries, 2)
    assert books.tolist() == expected
    found = encode_vectors(vectors.unionByName(spark.createDataFrame([(*odd[4], "l", "x")], COLUMNS)), books).collect()
    assert {r.vec_id: list(r.code) for r in found} == codes
    assert {r.vec_id: r.error for r in found} == errors
    assert len(found) == len(rows)


def test_whole_nodes_and_leaves_agree():
    """Ties between equal entries go to the first, wherever they are decided."""
    rng = np.random.default_rng(3)
    points = rng.integers(-9, 9, (2, 3000, 3))
    entries = np.concatenate([rng.integers(-9, 9, (2, 20, 3))] * 2, 1)
    tree = build_tree(points, 8)
    codes, sums, counts = nearest(tree, entries)
    far = ((tree.points[:, :, None] - entries[:, None]) ** 2).sum(3)
    assert (codes == far.argmin(2)).all()
    for p in range(2):
        assert (counts[p] == np.bincount(codes[p], minlength=40)).all()
        assert all((sums[p, e] == tree.points[p][codes[p] == e].sum(0)).all() for e in range(40))


def test_nothing_to_code(spark):
    empty = spark.createDataFrame([(1, None, "l", "x")], COLUMNS)
    assert fit_codebooks(empty) is None
    assert encode_vectors(empty, None).count() == 0


def test_too_large_components_are_refused(spark):
    with pytest.raises(Exception, match="components must lie within"):
        fit_codebooks(spark.createDataFrame([(1, [1e30] * 16, "l", "x")], COLUMNS))
