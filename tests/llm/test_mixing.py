"""Targets and inclusion rates of a mix against a plain calculation, on rows made up for the test."""

import random
from collections import defaultdict

import pytest

from gridledger.llm import mixing


def filled(total, wants, sizes, most):
    """Shares in proportion to ``wants``, none above ``most`` times its size, that add up to ``total``."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(most * s, level * w) for w, s in zip(wants, sizes)) < total else (low, level)
    return [min(most * s, high * w) for w, s in zip(wants, sizes)]


def test_targets_and_inclusion_rates(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.choice([1, 3, 9, 40, 150]), rng.choices([None, "a", "b", "c"], [1, 20, 8, 2])[0]) for i in range(12_000)]
    docs = spark.createDataFrame([*rows, (-1, None, "a"), (-2, "", "b")], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(text.split())
    sources = ["a", "b", "c", None]
    targets = dict(zip(sources, filled(sum(sizes.values()), [1, 2, 3, 1], [sizes[s] for s in sources], 3)))
    strata = defaultdict(list)
    for r in got:
        assert r.target == pytest.approx(targets[r.source]) and r.source_size == sizes[r.source] and r.copies <= 3
        strata[r.source, r["size"]].append(r)
    rates = set()
    for source in sources:
        known = [(size, rs) for (s, size), rs in strata.items() if s == source and size]
        words = [size * len(rs) for size, rs in known]
        shares = filled(targets[source], [size.bit_length() * w for (size, _), w in zip(known, words)], words, 3)
        for (size, rs), share, total in zip(known, shares, words):
            assert rs[0].expected == pytest.approx(share / total, abs=1e-6)
            rates.add(round(rs[0].expected, 3))
            if len(rs) > 300:
                assert sum(r.copies for r in rs) / len(rs) == pytest.approx(rs[0].expected, abs=0.08)
        assert abs(sum(r.taken for r in got if r.source == source) - targets[source]) < 150
    assert len(rates) > 8 and all(r.copies == 0 for r in got if r["size"] == 0)
