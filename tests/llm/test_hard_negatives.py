"""Hard negatives and exact products against plain integer arithmetic."""

from __future__ import annotations

import math

import numpy as np
import pytest

from blotter.llm import hard_negatives, residues


@pytest.mark.parametrize("width, largest", [(1, 2**31 - 1), (3, 10), (64, 256), (64, 2**28), (3000, 2**20), (2500, 1)])
def test_products_are_exact(width, largest):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-largest, largest + 1, (rows, width)) for rows in (7, 5))
    a[0], b[0] = largest, -largest  # the largest score there can be
    primes = residues.chosen_primes(width, width * largest**2)
    found = residues.multiply(residues.residues(a, primes), residues.residues(b, primes), primes)
    assert found.tolist() == [[sum(map(int.__mul__, x, y)) for y in b.tolist()] for x in a.tolist()]


def brute_force(rows: list[tuple]) -> set[tuple]:
    """All hard negatives of ids divisible by 10, from all scores."""
    usable = {
        i: (label, [math.floor(256 * x) for x in vector])
        for i, vector, label in rows
        if None not in (i, vector, label) and all(x is not None and math.isfinite(x) for x in vector)
    }
    found = set()
    for anchor, (label, own) in usable.items():
        if anchor % 10:
            continue
        scores = {i: sum(map(int.__mul__, own, other)) for i, (_, other) in usable.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if usable[i][0] == label][:5]:
            high = scores[positive]
            near = [i for i in order if usable[i][0] != label and 80 * high <= 100 * scores[i] <= 100 * high][:5]
            found |= {(anchor, positive, rank, i, high, scores[i]) for rank, i in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("block", [8192, 50])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    rng = np.random.default_rng(2)
    points = rng.standard_normal((300, 8)) * 0.4 + 0.3
    points[50:120] = points[50]  # one vector many times
    rows = [(i, p.tolist(), int(rng.integers(0, 3))) for i, p in enumerate(points)]
    rows += [(300, None, 1), (310, [1.0] * 8, None), (320, [math.nan] * 8, 1), (330, [None] + [1.0] * 7, 1), (340, [0.0] * 8, 2), (350, [math.inf] * 8, 0)]
    # A third row of one id changes nothing, nor does another column named like those used within.
    frame = spark.createDataFrame([(*row, 0) for row in [*rows, rows[7], rows[20], rows[20]]], "vec_id long, embedding array<double>, label int, down int")
    found = hard_negatives.mine_hard_negatives(frame, frame.where("vec_id % 10 = 0"))
    listed = [tuple(row) for row in found.collect()]
    assert len(listed) == len(set(listed)) and set(listed) == brute_force(rows)
    assert any(row[0] == 50 for row in listed)


def test_tables_without_rows_or_anchors(spark):
    frame = spark.createDataFrame([(1, [1.0], 0), (2, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    none = frame.where("vec_id < 0")
    assert hard_negatives.mine_hard_negatives(none, none).count() == 0
    assert hard_negatives.mine_hard_negatives(frame, none).count() == 0
    assert hard_negatives.mine_hard_negatives(none, frame).count() == 0
