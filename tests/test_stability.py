"""Agreement of repeated fits, against all pairs of points."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from clusterframe.operators.stability import pair_agreement, stability


def test_agreement_equals_all_pairs():
    random = np.random.default_rng(1)
    labels = [tuple(row) for row in random.integers(0, 4, (60, 3)).tolist()]
    pairs = list(combinations(labels, 2))
    for a, b in ((0, 1), (1, 2)):
        in_a, in_b = (sum(p[i] == q[i] for p, q in pairs) for i in (a, b))
        both = sum(p[a] == q[a] and p[b] == q[b] for p, q in pairs)
        expected = in_a * in_b / len(pairs)
        want = (both - expected) / ((in_a + in_b) / 2 - expected)
        assert pair_agreement(Counter(labels), a, b) == (in_a, in_b, both, pytest.approx(want))
    assert pair_agreement({(0, 1): 5}, 0, 1) == (10, 10, 10, 1.0) and pair_agreement({(0, 0): 1}, 0, 1)[3] == 1.0


def test_clear_groups_are_stable(spark):
    rows = [([float(100 * (i % 2) + i % 7), 0.0],) for i in range(200)]
    points = spark.createDataFrame(rows, "features array<double>")
    found = stability(points, (2, 5), max_iter=20)
    assert [r[:3] for r in found] == [(k, a, b) for k in (2, 5) for a, b in ((0, 1), (0, 2), (1, 2))]
    assert all(r[3:] == (9900, 9900, 9900, 1.0) for r in found[:3])
    assert stability(points.where("false"), (2, 5)) == []
