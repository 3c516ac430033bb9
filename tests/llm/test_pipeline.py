"""The stages of the corpus pipeline on documents made up for the test."""

import os
import random

import corpus_pipeline
from gridledger.session import shared_folder


def tables(spark, folder):
    rng = random.Random(4)
    words = ["river", "stone", "the", "of", "and", "lantern", "walks", "in", "garden", "to", "holds", "evening"]
    good = [" ".join(rng.choice(words) for _ in range(60)) + f" {i}." for i in range(200)]
    bad = [" ".join(f"{rng.choice(words)}$$$" for _ in range(60)) for _ in range(200)]
    # The secret is made up.
    texts = [*good, *bad, good[0], good[1] + " password = 'abcdefgh12'", None, ""]
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), True, "x", 0) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, good_quality boolean, quality_score string, size int").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 200), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return texts


def test_stages_keep_columns_and_take_effect(spark, tmp_path):
    texts = tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns, name
        docs = docs.checkpoint()
        seen[name] = docs.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in seen.items()}
    assert set(range(200)) <= ids["quality"] and len(ids["quality"] & set(range(200, 400))) < 10
    assert 0 in ids["near-duplicates"] and 400 not in ids["near-duplicates"]
    assert not any("abcdefgh12" in (r.text or "") for r in seen["secrets"]) and all(r.n_chars == len(r.text or "") for r in seen["secrets"])
    assert {r.text for r in seen["mixing"]} <= {r.text for r in seen["secrets"]} and len(texts) == 404


def test_a_run_leaves_only_its_result(spark, tmp_path):
    tables(spark, str(tmp_path))
    folder = os.path.join(shared_folder(spark).removeprefix("file:"), "corpus")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 150
    left = sorted(name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before)
    assert left == ["packing"]
