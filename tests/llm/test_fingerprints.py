"""Document fingerprints against shingle sets worked out in plain Python."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import fingerprints


def shingles(text: str) -> set:
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def pairs(spark):
    """Made-up pairs of texts: equal, contained, half shared, unrelated, short, empty and missing."""
    rng = np.random.default_rng(1)
    words = lambda n: " ".join(f"w{x}" for x in rng.integers(0, 10**6, n))
    long, other, part = words(20_000), words(5000), words(400)
    texts = [
        (long, long), (long, part + " " + long), (long + " " + part, part), (long, other), (part + " " + other, part + " " + long),
        ("one two three four five six seven", "one two three four five six eight"), ("a b", "a b"), ("a b", "a c"),
        ("", ""), ("", "a"), (None, ""), (" \n ", ""), ("x " * 9000, "x " * 50), ("A  B\tC", "a b c"),
    ]
    rows = [(i, a, b) for i, (a, b) in enumerate(texts)]
    frame = spark.createDataFrame(rows, "id int, a string, b string")
    return texts, frame.select("id", *(fingerprints.fingerprint(F.col(c)).alias(c) for c in "ab"))


def test_fingerprints_hold_every_low_hash(spark, pairs):
    texts, frame = pairs
    for row in frame.collect():
        for text, own in zip(texts[row.id], (row.a, row.b)):
            own_shingles = sorted(shingles(text or ""))
            assert own == sorted(own) and len(own) == len(set(own))
            if len(own_shingles) <= fingerprints.LEAST:
                assert len(own) == len(own_shingles)
            listed = spark.createDataFrame([(list(s),) for s in own_shingles], "words array<string>").select(F.xxhash64("words"))
            hashes = sorted(h for (h,) in listed.collect())
            low = [h for h in hashes if h <= fingerprints.CEILING]
            assert own == (low if len(low) >= fingerprints.LEAST else hashes[: fingerprints.LEAST])


def test_estimates_are_near_the_truth(pairs):
    texts, frame = pairs
    a, b = F.col("a"), F.col("b")
    for row in frame.select("id", fingerprints.containment(a, b).alias("c"), fingerprints.likeness(a, b).alias("l"), (a == b).alias("same")).collect():
        first, second = (shingles(text or "") for text in texts[row.id])
        common = len(first & second)
        assert row.c == pytest.approx(common / len(first) if first else 0.0, abs=0.08)
        expected = 1.0 if first == second else common / min(len(first), len(second)) if first and second else 0.0
        assert row.l == pytest.approx(expected, abs=0.12)
        assert row.same == (first == second)


def test_merged_fingerprints_equal_those_of_all_shingles(spark, pairs):
    texts, frame = pairs
    merged = {row.id: row.m for row in frame.select("id", fingerprints.merge(F.col("a"), F.col("b")).alias("m")).collect()}
    own = {row.id: row for row in frame.collect()}
    assert merged[0] == own[0].a and merged[8] == []
    # The longer text holds all of the shorter one.
    assert merged[1] == own[1].b and merged[2] == own[2].a


def test_fingerprints_as_text(spark):
    frame = spark.createDataFrame([([-(2**63), -1, 255],), ([],)], "own array<long>")
    found = [row[0] for row in frame.select(fingerprints.as_text(F.col("own"))).collect()]
    assert found == ["8000000000000000" + "f" * 16 + "00000000000000ff", ""]
