"""Repeated passages against brute force, on small texts made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from gridledger.llm.repeats import maximal_repeats, without_repeats


def rest_by_brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    windows = Counter(x[i:i + length] for x in data for i in range(len(x) - length + 1))
    rest = []
    for x in data:
        repeated = np.zeros(len(x), bool)
        for i in range(len(x) - length + 1):
            repeated[i:i + length] |= windows[x[i:i + length]] > 1
        rest.append(bytes(np.frombuffer(x, np.uint8)[~repeated]))
    return rest


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = lambda n: " ".join(rng.choice(["ab", "c", "dé", "xyz", "q"]) + str(rng.randrange(30)) for _ in range(n))
    base, short, long = [words(60) for _ in range(20)], words(12), words(30)

    def changed(text):
        parts = text.split()
        parts[rng.randrange(len(parts))] = "changed"
        return " ".join(parts)

    return [*base, *[base[0]] * 3, *map(changed, base[:10]), *[changed(base[1]) for _ in range(30)],
            *[words(5) + short + words(6) for _ in range(40)], *[words(3) + long + words(2) + long for _ in range(20)],
            None, "", "a" * 200, "a" * 41, "ab" * 60, "short"]


# Groups of 5 rows make crowded anchors split into halves again and again.
@pytest.mark.parametrize("group_rows", [4096, 5])
def test_what_is_left_equals_brute_force(spark, texts, group_rows):
    ids = [i // 2 if i % 7 else None for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id long, text string, repeats string")
    rows = without_repeats(docs, length=40, group_rows=group_rows).collect()
    key = lambda r: tuple(map(str, r))
    expected = sorted(zip(ids, texts, rest_by_brute_force(texts, 40)), key=key)
    assert sorted(((r.doc.doc_id, r.doc.text, bytes(r.kept)) for r in rows), key=key) == expected
    for r in rows:
        ends = [x for s in r.repeats for x in (s.start, s.end)]
        assert ends == sorted(set(ends)) and len((r.doc.text or "").encode()) - len(r.kept) == sum(s.end - s.start for s in r.repeats)


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_maximal_repeats_have_all_occurrences():
    texts = [b"xxabcdefyy", b"zabcdefq", b"abcdw", b"-abcdefy"]
    found = {texts[at[0][0]][at[0][1]:at[0][1] + size]: sorted(at) for size, at in maximal_repeats(texts, 4)}
    assert found == {b"abcdefy": [(0, 2), (3, 1)], b"abcdef": [(0, 2), (1, 1), (3, 1)], b"abcd": [(0, 2), (1, 1), (2, 0), (3, 1)]}
