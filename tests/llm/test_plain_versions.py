"""Quality rules and licence rules against plain versions that look at one text at a time."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from gridledger.llm import licences, quality


def plain_statistics(text: str | None) -> dict[str, float]:
    text = text or ""
    words = [w for w in re.split(r"[ \t-\r]+", text) if w]
    chars, count = max(len(text), 1), max(len(words), 1)
    return {
        "words": len(words), "word_length": chars / count, "lines": text.count("\n") + 1,
        "capitals": sum(c.isupper() for c in text) / chars,
        "symbols": sum(not c.isalnum() and not c.isspace() for c in text) / chars,
        "distinct_words": len(set(words)) / count, "short_words": sum(len(w) <= 3 for w in words) / count,
    }


def plain_score(model: quality.RuleModel, statistics: dict[str, float]) -> float:
    odds = model.intercept
    for rule in model.rules:
        if all((statistics[name] > at) == above for name, above, at in rule.conditions):
            odds += rule.weight
    return 1 / (1 + math.exp(-odds))


def test_quality_scores_equal_plain_rules(spark):
    # Texts made up for the test: sentences, shouting with symbols, and odd ones.
    draw = random.Random(3)
    good = [" ".join(draw.choices("the river runs slowly past old mills and quiet gardens".split(), k=draw.randint(20, 60))) for _ in range(60)]
    bad = [" ".join(draw.choices("BUY now!!! $$$ CLICK >>> win".split(), k=draw.randint(3, 40))) for _ in range(60)]
    odd = [None, "", " ", "\n\n\n", "Übergröße ÄÖ", "a" * 50_000, "one\ttwo\x0bthree\r\nfour"]
    texts = [*good, *bad, *odd]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    assert model.rules
    rows = quality.with_statistics(docs).withColumn("score", model.score()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        expected = plain_statistics(texts[row.doc_id])
        assert {name: row[name] for name in quality.STATISTICS} == pytest.approx(expected), texts[row.doc_id]
        assert row.score == pytest.approx(plain_score(model, {name: row[name] for name in quality.STATISTICS}))


def test_licences_equal_trying_every_rule_at_every_sentence(spark):
    draw = random.Random(8)
    names = sorted(licences.SENTENCES)
    same = {name: licences.KNOWN[licences.normalised(licences.SENTENCES[name])] for name in names}
    cases = []
    for _ in range(300):
        parts = []
        for _ in range(draw.randint(0, 4)):
            parts += draw.choice([draw.choice(licences.RULES)[1], [draw.choice(names)]])
        cases.append(parts)
    # Each sentence is a paragraph, between others that name no licence.
    texts = ["\n\n".join(["A license follows."] + [licences.SENTENCES[name] for name in parts] + ["Thank you."]) for parts in cases]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.found for r in docs.select("doc_id", licences.licences(F.col("text")).alias("found")).collect()}
    for i, parts in enumerate(cases):
        read, place, expected = [same[name] for name in parts], 0, []
        while place < len(read):
            fitting = [(licence, len(ids)) for licence, ids in licences.RULES if read[place:place + len(ids)] == [same[name] for name in ids]]
            if fitting and fitting[0][0] not in expected:
                expected.append(fitting[0][0])
            place += fitting[0][1] if fitting else 1
        assert got[i] == expected, parts
    assert docs.limit(0).select(licences.licences(F.col("text"))).count() == 0
