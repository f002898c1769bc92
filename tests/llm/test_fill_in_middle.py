"""Fill-in-the-middle texts against slices of Python strings, and boundary sets against sorted lists."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from blotter.llm import boundaries
from blotter.llm.fill_in_middle import fill_in_middle, restore

# Made up: each kind of container, markers, empty and missing texts.
TEXTS = [
    "plain ascii text " * 9000, "é" * 70_000, "日本語 " * 30_000, "a" * 66_000 + "é", "<P> inside", "almost <P", "<S", "", None,
    "x", "😀", "tail<", "é combining", "\0 nul", "ab<M>",
] + [f"text {i} – with a däsh and <angle>" for i in range(200)]


def expected(doc_id: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, form string, cut int")
    made = fill_in_middle(docs).withColumn("restored", restore(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(TEXTS) and {row.form for row in made} == {"plain", "psm", "spm"}
    for row in made:
        text = TEXTS[row.doc_id] or ""
        assert tuple(row)[1:6] == expected(row.doc_id, text)
        assert row.restored == text
    assert fill_in_middle(docs.where("doc_id < 0")).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([0.0, 0.001, 0.3, 0.97, 1.0]), st.integers(1, 200_000))
def test_boundary_sets_select_every_offset(seed, share, size):
    rng = np.random.default_rng(seed)
    mask = rng.random(size) < share
    own, places = boundaries.BoundarySet(mask), np.flatnonzero(mask)
    assert len(own) == len(places)
    for k in {0, len(places) - 1, *rng.integers(0, max(1, len(places)), 30).tolist()}:
        if 0 <= k < len(places):
            assert own.select(k) == places[k]


@pytest.mark.parametrize("share, kind", [(0.001, boundaries.SortedOffsets), (0.5, boundaries.Bitmap), (1.0, boundaries.Runs)])
def test_the_smallest_container_is_used(share, kind):
    mask = np.random.default_rng(0).random(boundaries.CONTAINER_BYTES) < share
    assert type(boundaries.container(mask)) is kind
