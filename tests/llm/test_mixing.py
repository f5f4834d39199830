"""Mixes of sources: targets equal those of exact resharing, and words come near them."""

import random
from collections import defaultdict
from fractions import Fraction

import pytest

from sitelens.llm import mixing

SCHEMA = "doc_id long, source string, size long"


def shared_out(sizes):
    """Targets by resharing step by step."""
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    left, open_, targets = Fraction(sum(sizes.values())), dict(weights), {}
    while open_:
        share = left / sum(open_.values())
        full = [s for s in open_ if open_[s] * share > 3 * sizes[s]]
        if not full:
            return targets | {s: w * share for s, w in open_.items()}
        for s in full:
            targets[s] = 3 * sizes[s]
            left -= targets[s]
            del open_[s]
    return targets


def test_targets_and_words(spark):
    draw = random.Random(3)
    names = [None, "", "a", "B", "é", "z", "𝒳"] + [f"s{i}" for i in range(20)]
    rows = [(d, s, int(draw.paretovariate(0.8))) for d, s in enumerate(draw.choices(names, weights=[100, *[2] * 5, *range(1, 22)], k=3000))]
    rows += [(d, "none", 0) for d in range(5)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(7)
    found = mixing.mix_sources(df).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert r.taken <= 3 * r.size
    targets = shared_out(sizes)
    assert len(found) == len(rows)
    for r in found:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(float(targets[r.source]))
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 1
    again = mixing.mix_sources(df.repartition(3)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}


def test_preferred_documents_get_more_copies(spark):
    rows = [(d, s, 10, 20.0 if d % 2 else None) for s in "ab" for d in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA + ", preference double")
    taken = defaultdict(int)
    for r in mixing.mix_sources(df).collect():
        taken[r.source, r.doc_id % 2] += r.taken
    assert taken["a", 1] > 2 * taken["a", 0] and taken["b", 1] > taken["b", 0]


def test_repeated_rows_and_empty_tables(spark):
    df = spark.createDataFrame([(1, "a", 5)] * 50 + [(2, "b", 5)] * 50, SCHEMA)
    taken = defaultdict(int)
    for r in mixing.mix_sources(df).collect():
        taken[r.source] += r.taken
    assert abs(taken["a"] - 500 / 3) <= 50 and abs(taken["b"] - 1000 / 3) <= 50
    assert mixing.mix_sources(df.limit(0)).count() == 0
    assert {r.taken for r in mixing.mix_sources(spark.createDataFrame([(1, None, 0)], SCHEMA)).collect()} == {0}


def test_texts_of_the_mix(spark):
    rows = [(d, f"{d} " * (1 + d % 7), "ab"[d % 2], d) for d in range(60)] + [(60, None, "a", 0), (61, "\n", None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, size long")
    shares = {r.doc_id: r.taken for r in mixing.document_shares(documents).collect()}
    assert shares[60] == shares[61] == 0
    mixed = mixing.mixed_texts(documents)
    assert mixed.columns == documents.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
        assert set(r.text.split()) == {str(r.doc_id)}
    total = sum(1 + d % 7 for d in range(60))
    assert abs(words["a"] - total / 3) <= 1 and abs(words["b"] - total * 2 / 3) <= 1
