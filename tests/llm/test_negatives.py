"""Hard-negative mining against brute force; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import pytest

from townstamp.llm import negatives

VECTORS = "vec_id long, label int, embedding array<float>, score string, part int"


def vectors_of(spark, rows):
    """Vectors with two more columns, whose names the operator uses itself."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], VECTORS)


def slow_negatives(rows, anchors, positives, count, least, most):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = set()
    for a, own, vector in (w for w in whole if w[0] in anchors):
        ranked = sorted((-sum(x * y for x, y in zip(vector, v)), i, label) for i, label, v in whole if i != a)
        for p, best in [(i, -s) for s, i, label in ranked if label == own][:positives]:
            inside = [(i, -s) for s, i, label in ranked if label != own and least * best <= -100 * s <= most * best]
            out |= {(a, p, rank, i, best, s) for rank, (i, s) in enumerate(inside[:count], 1)}
    return out


@pytest.mark.parametrize("blocks", [1, 9])
def test_negatives_equal_brute_force(spark, blocks):
    r = random.Random(5)
    rows = [(i - 40, r.choice([0, 0, 0, 1, 2]), [r.choice([-1.0, 0.0, 0.3, 0.5, 1.0]) for _ in range(5)]) for i in range(300)]
    rows += [(1000 + i, 1, [0.5] * 5) for i in range(150)]  # one vector many times: ties beyond every limit
    rows += [(2000, 3, [1.0] * 5), (2001, 3, [-1.0] * 5), (2002, 4, [1.0] * 5), (2003, 0, [1.0, 1.0])]
    anchors = {i for i, *_ in rows if i % 25 == 0} | {2002, 2003}
    odd = [(None, 1, [1.0] * 5), (7001, None, [1.0] * 5), (7002, 1, None), (7003, 1, [1.0, None, 1.0, 1.0, 1.0]), (7004, 1, [float("nan")] * 5), (7005, 0, [float("inf")] * 5)]
    vectors = vectors_of(spark, rows + odd).repartition(blocks)
    asked = vectors_of(spark, [x for x in rows if x[0] in anchors] + odd)
    found = negatives.mine(vectors, asked, positives=4, negatives=6, least=20, most=80)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(x) for x in found.collect()]
    assert set(got) == slow_negatives(rows, anchors, 4, 6, 20, 80) and len(got) == len(set(got))


def test_no_rows_no_negatives(spark):
    some = vectors_of(spark, [(1, 1, [1.0]), (2, 2, [0.5])])
    assert negatives.mine(some.limit(0), some.limit(0)).count() == 0
    assert negatives.mine(some, some).count() == 0  # no row has a partner of its label


def test_keys_sort_as_their_parts():
    parts = [(a, s, k, i) for a in (-5, 0, 3) for s in (9, 0, -9) for k in (0, 1) for i in (-2, 7)]
    assert sorted(parts, key=lambda p: negatives.pack_key(*p)) == parts
    assert [negatives.unpack_key(negatives.pack_key(*p)) for p in parts] == parts
