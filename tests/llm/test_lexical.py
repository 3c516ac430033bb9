"""Ranked search against scores of all documents, on small texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from gridledger.llm.lexical import ranked


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked_by_brute_force(docs, queries):
    counts = [Counter(terms(text)) for _, text in docs]
    sizes = [sum(c.values()) for c in counts]
    n, total, held = sum(s > 0 for s in sizes), sum(sizes), Counter(t for c in counts for t in c)
    asked, rows = {}, set()
    for item, text in queries:
        asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for (doc, _), count, size in zip(docs, counts, sizes):
            scale = 10 + 90 * size * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * scale))
                        for t in wanted if t in count)
            scores.append((-score, -1 if doc is None else doc))
        rows |= {(item, i, None if doc < 0 else doc, -score) for i, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:10], 1)}
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    text = lambda n: " ".join(f"w{int(rng.paretovariate(0.6)) % 300}" for _ in range(n))
    texts = [text(rng.randrange(1, 80)) for _ in range(3000)]
    texts += [*[texts[0]] * 20, None, "", "--", "Ä w5 É", "W5 w5-w6"]
    docs = [(i if i % 50 else None, t) for i, t in enumerate(texts)]
    queries = [(1, text(12)), (2, text(30)), (2, "w7 w250"), (3, None), (4, "nowhere"), (None, "W5 Ä"), (1, text(3)), *[(i, text(10)) for i in range(10, 50)]]
    return docs, queries, spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string"), spark.createDataFrame(
        queries, "item_id long, text string")


@pytest.mark.parametrize("options", [{}, {"shard_docs": 300}, {"block_bytes": 300}])
def test_best_documents_equal_those_of_all_scores(tables, options):
    docs, queries, docs_df, queries_df = tables
    rows = [tuple(r) for r in ranked(docs_df, queries_df, **options).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranked_by_brute_force(docs, queries)


def test_empty_tables(tables):
    _, _, docs, queries = tables
    assert ranked(docs.limit(0), queries).count() == ranked(docs, queries.limit(0)).count() == 0
