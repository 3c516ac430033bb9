"""Corpus operators against brute force and round trips on small rows, all of them made up for the tests."""

import hashlib
import os
import re
import textwrap

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from gridledger.llm import licences, mixing, packing, quality, secrets, simhash, spherical, tokens, warc

# Columns named like those that the operators add.
DOCS = "doc_id long, text string, source string, n_chars long, fingerprint string, size string, spans string"


def docs_of(spark, texts, sources=None):
    rows = [(i, t, (sources or ["a"] * len(texts))[i], 0, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in "bcdfgklm" for b in ("arn", "elt", "ion", "oud", "ush")]
    base = [" ".join(rng.choice(words, 60)) for _ in range(60)]
    near = [t.replace(t.split()[7], "changed", 1) for t in base[:20]]
    return [*base, *near, base[0], base[0].upper(), None, "", " \n", "one", "One", "a b", "long " * 5000]


def naive_print(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(n, linked):
    group = list(range(n))
    for a in range(n):
        for b in range(a):
            if linked(a, b) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("max_bits", [3, 9])
def test_simhash_groups_equal_all_pairs(spark, texts, max_bits):
    prints = [naive_print(t) for t in texts]
    expected = groups_of(len(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= max_bits)
    got = simhash.near_duplicates(docs_of(spark, texts), max_bits=max_bits).orderBy("doc_id").collect()
    assert [r.fingerprint % 2**64 for r in got] == prints
    assert [r.component_id for r in got] == expected


def test_crowded_cells_are_compared_in_blocks(spark):
    prints = [(1 << a) | (1 << b) for a in range(12) for b in range(a)]
    rows = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    links = simhash.near_links(rows, block_rows=5).collect()
    linked = {(r.a, r.b) for r in links} | {(r.b, r.a) for r in links}
    assert set(groups_of(len(prints), lambda a, b: (a, b) in linked)) == {0}


def test_simhash_keeps_one_of_each_group_and_takes_empty_tables(spark, texts):
    docs = docs_of(spark, texts)
    kept = simhash.without_near_duplicates(docs.unionByName(docs.where("doc_id < 5")))
    assert kept.columns == docs.columns
    groups = simhash.near_duplicates(docs).select("component_id").distinct()
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.component_id for r in groups.collect())
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_simhash_keeps_different_texts_with_missing_or_repeated_ids(spark):
    rows = [(None, "red green blue grey"), (None, "one two six ten"), (None, "one two six ten"), (None, "an apple a day"),
            (7, "An apple a day"), (7, "some other words here"), (8, "some other words here")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [rows[0], rows[1], rows[4], rows[5]]))


def test_embedding_links_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.standard_normal((150, 16))
    vectors = np.vstack([base, base[:40] + 0.1 * rng.standard_normal((40, 16)), base[:1], np.tile(base[1], (45, 1)) + 0.05 * rng.standard_normal((45, 16))])
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0]]
    rows = [*vectors.tolist(), *odd]
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= 0.9
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, links int")
    got = spherical.near_duplicates(frame, block_rows=20).orderBy("vec_id").collect()
    assert [r.n_links for r in got] == [*(near.sum(axis=1) - 1), *[0] * len(odd)]
    expected = groups_of(len(rows), lambda a, b: a < len(vectors) and near[a, b])
    assert [r.component_id for r in got] == expected
    assert [r.kept for r in got] == [i == g for i, g in enumerate(expected)]
    assert spherical.near_duplicates(frame.limit(0)).count() == 0


def test_sketches_never_hide_a_link():
    rng = np.random.default_rng(6)
    for size in (1, 2, 15, 64):
        base = rng.standard_normal((60, size)) * rng.choice([1, 1, 30], (60, size))
        vectors = np.vstack([base, base + 0.2 * rng.standard_normal(base.shape), np.eye(size)])
        units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
        bounds = spherical.bounding(spherical.sketches(units))
        assert (bounds @ bounds.T - 1 >= units @ units.T).all()


def test_mix_meets_targets_and_repeats(spark):
    rng = np.random.default_rng(6)
    texts = ["w " * int(n) for n in rng.integers(0, 60, 900)] + [None]
    sources = [str(s) if s else None for s in rng.choice([0, 1, 2, 3], 900, p=[0.05, 0.6, 0.3, 0.05])] + ["1"]
    docs = docs_of(spark, texts, sources)
    first, again = (sorted(map(tuple, mixing.mix_sources(d).select("doc_id", "source_size", "target", "taken", "size").collect()))
                    for d in (docs, docs.repartition(7)))
    assert first == again
    by_source = {}
    for doc, source_size, target, taken, size in first:
        assert taken <= 3 * size
        have = by_source.setdefault(sources[doc], [source_size, target, 0])
        have[2] += taken
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(sum(s for s, _, _ in by_source.values()))
    assert all(t <= 3 * s and abs(taken - t) < 10 for s, t, taken in by_source.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_mixed_documents_are_those_taken_where_ids_are_missing_or_repeated(spark):
    rows = [(None if i % 3 else i % 5, "w " * i, "ab"[i % 2]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {(r.source, r["size"]): r.copies for r in mixing.mix_sources(docs).where("copies > 0").collect()}
    mixed = [(r.source, len(r.text.split())) for r in mixing.mixed_documents(docs).collect()]
    assert taken == {row: mixed.count(row) for row in mixed}


def test_best_lengths_equal_trying_all(spark):
    from itertools import combinations
    histogram = {1: 9, 3: 4, 4: 7, 8: 2, 9: 6, 15: 1}
    padding = lambda chosen: sum(c * (min(b for b in chosen if b >= n) - n) for n, c in histogram.items())
    best = min(padding((*some, 15)) for some in combinations([1, 3, 4, 8, 9], 2))
    assert padding(packing.best_lengths(histogram, 3)) == best


def test_packing_holds_every_token_once(spark, texts):
    from tokenizers import Tokenizer
    same = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    same.encode_special_tokens = True
    given = [*texts, "日本語𝄞é " * 300, "a <|endoftext|> b", " " * 300_000 + "x", "q" * 120_000, "two  spaces \n\n and lines\n" * 6000]
    rows = packing.pack(docs_of(spark, given), max_length=50, buckets=4, batch_tokens=200, with_text=True).collect()
    whole, counts = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        whole[r.doc_id] = whole.get(r.doc_id, "") + r.text
        counts[r.doc_id] = counts.get(r.doc_id, 0) + r.n_tokens
        assert r.n_tokens <= r.bucket_length <= 50
    assert whole == {i: t or "" for i, t in enumerate(given)}
    assert all(counts[i] == len(same.encode(t or "", add_special_tokens=False)) for i, t in enumerate(given) if t is None or len(t) < 300_000)
    places = [(r.bucket_length, r.batch, r.slot) for r in rows]
    assert len(set(places)) == len(places) and all(b * (s + 1) <= 200 for b, _, s in places)
    sizes = {}
    for length, batch, _ in places:
        sizes[length, batch] = sizes.get((length, batch), 0) + 1
    last = {length: max(b for n, b in sizes if n == length) for length, _ in sizes}
    assert all(n == 200 // length for (length, batch), n in sizes.items() if batch < last[length])
    assert packing.pack(docs_of(spark, given).limit(0)).count() == 0


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_encoding_whole_texts(spark, texts, file):
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    odd = ["  two  spaces ", "a <|endoftext|> b<|endoftext|>", "tab\tand\n\nline \n end", "é ́x", "it's 12 345 ...", "日本語 テキスト"]
    given = [*texts, *odd]
    if file.endswith(".json"):
        from tokenizers import Tokenizer
        whole = Tokenizer.from_file(path)
        count = lambda t: len(whole.encode(t, add_special_tokens=False))
    else:
        from sentencepiece import SentencePieceProcessor
        whole = SentencePieceProcessor(model_file=path)
        count = lambda t: len(whole.encode(t))
    got = docs_of(spark, given).select("doc_id", tokens.token_count(F.col("text"), path).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in got] == [count(t or "") for t in given]


# Invented credentials, for the tests only.
SECRETS = [
    'x password = "hunter22" y', "Token:abc", "token=token: abcdef1", "é𝄞 api_key: ABCDEF12 and apikey=abcdef", "AKIA" + "A1" * 8, "AKIA" + "A" * 15,
    "0123456789abcdef01234567 f", "secret=" + "ab" * 14, None, "", "pAsSwD='aaaaaa'", "ghp_" + "a1B2" * 9,
]


def naive_spans(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secrets_equal_plain_search_and_are_masked(spark):
    docs = docs_of(spark, SECRETS)
    docs = docs.unionByName(docs.where("doc_id = 0"))
    for row in secrets.with_secrets(docs).collect():
        basic = [tuple(s) for s in row.spans if s.kind in secrets.BASE_KINDS]
        assert basic == naive_spans(row.doc.text or "")
    clean = {r.doc_id: r.text for r in secrets.masked(docs).collect()}
    assert clean[0] == "x [SECRET]\" y" and clean[1] == "Token:abc" and clean[8] is None and clean[11] == "[SECRET]"
    assert secrets.masked(docs).columns == docs.columns
    assert secrets.with_secrets(docs.limit(0)).count() == 0


def test_private_keys_are_masked_as_a_whole(spark):
    # Invented keys, for the tests only: their bodies are no valid keys.
    lines = ["MIIEinvented+/" + c * 50 for c in "ABC"] + ["shortEnd="]
    body = "\n".join(lines)
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    block, block_end = "-----BEGIN PGP PRIVATE KEY BLOCK-----", "-----END PGP PRIVATE KEY BLOCK-----"
    sealed = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233445566778899AABBCCDDEEFF\n\n"
    escaped = "\\n".join([begin, *lines])
    masks = {
        f"a {begin}\n{body}\n{end} z": "a [SECRET] z",
        f"a\n{begin}\n{sealed}{body}\n{end}\nz": "a\n[SECRET]\nz",
        f"a\n{block}\nVersion: x - 1\n\n{body}\n=abcd\n{block_end}\nz": "a\n[SECRET]\nz",
        f'"{escaped}\\n{end}\\n" z': '"[SECRET]\\n" z',
        f"a\n{begin}\n{body}\nWords after it.": "a\n[SECRET]\nWords after it.",
        f"a\r\n{begin}\r\n{sealed}{body}": "a\r\n[SECRET]",
        f'"{escaped}" z': '"[SECRET]" z',
        f"{begin}\n{body}\nWords between.\n{begin}\n{body}\n{end}\nz": "[SECRET]\nWords between.\n[SECRET]\nz",
        f"The line {begin} starts a key.": "The line [SECRET] starts a key.",
        f"{begin}\n{'é𝄞-' * 200_000}\n{end} z": "[SECRET] z",
        "-----BEGIN PUBLIC KEY-----\nabc\n-----END PUBLIC KEY-----": "-----BEGIN PUBLIC KEY-----\nabc\n-----END PUBLIC KEY-----",
    }
    docs = docs_of(spark, list(masks))
    assert [r.text for r in secrets.masked(docs).orderBy("doc_id").collect()] == list(masks.values())
    spans = secrets.with_secrets(docs).where("doc.doc_id = 0").first().spans
    assert [(s.start, s.end) for s in spans if s.kind == "private_key"] == [(2, len(next(iter(masks))) - 2)]


def test_quality_rules_on_held_out_documents(spark):
    rng = np.random.default_rng(8)
    words = ["river", "stone", "the", "of", "and", "lantern", "walks", "in", "garden", "to"]
    good = [" ".join(rng.choice(words, 40)) + f" {i}." for i in range(150)]
    bad = [" ".join(f"{w}$$$" for w in rng.choice(words, 40)) for i in range(150)]
    docs = docs_of(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rows = quality.scored(docs, labels).select("doc.*", "quality_score", "good_quality").withColumn("held", quality.held_out()).collect()
    assert len(rows) == 302 and all(0 <= r.quality_score <= 1 for r in rows)
    held = [r for r in rows if r.held and r.doc_id < 300]
    assert sum(r.good_quality == (r.doc_id < 150) for r in held) / len(held) > 0.95
    assert quality.scored(docs, labels.limit(0)).count() == 302


def test_licences_by_sentences(spark):
    full = " ".join(licences.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"))
    texts = [f"Intro.\n{full}", "Some text\nReleased under the MIT License.", "a licence to walk", None, "Licensed under the Apache License, Version 2.0."]
    got = docs_of(spark, texts).select("doc_id", licences.licences(F.col("text")).alias("names")).orderBy("doc_id").collect()
    assert [r.names for r in got] == [["BSD-3-Clause"], ["MIT"], [], [], ["Apache-2.0"]]


@pytest.mark.parametrize("width", [40, 70, 100_000])
def test_every_licence_is_found_in_wrapped_notices(width):
    for licence, names in licences.RULES:
        notice = "\n".join(textwrap.fill(licences.SENTENCES[name], width) for name in names)
        assert licences.licences_in(f"Some words.\n{notice}\nMore words.") == [licence], names


@pytest.mark.parametrize("start, mark, end", [("", "# ", ""), ("/*\n", " * ", "\n */"), ("", "// ", ""), ("<!--\n", "", "\n-->"), ("", "dnl ", ""), ("", ";; ", "")])
@pytest.mark.parametrize("gap", ["\n", "\n\n"])
def test_licences_are_found_in_commented_headers(start, mark, end, gap):
    for licence, names in licences.RULES:
        notice = "\n".join(textwrap.fill(licences.SENTENCES[name], 70) for name in names)
        header = f"module.c - an example{gap}Copyright 2020 The X Authors{gap}{notice}\n\n    http://example.org/terms"
        commented = "\n".join((mark + line).rstrip() for line in header.split("\n"))
        assert licences.licences_in(f"{start}{commented}{end}\nint x;\n") == [licence], names


@pytest.mark.parametrize("licence, notice", [
    ("BSD-3-Clause", "{bsd} 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "{bsd}"),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "Example is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("CC0-1.0", "To the extent possible under law, Example Inc. has waived all copyright and related or neighboring rights to example.js."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-1.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
])
def test_common_licences_with_names_of_owners_and_works(licence, notice):
    text = notice.format(bsd=" ".join(licences.SENTENCES[name] for name in ("bsd-grant", "bsd-source", "bsd-binary")))
    for width in (30, 70, 100_000):
        assert licences.licences_in(textwrap.indent(textwrap.fill(text, width), " * ")) == [licence]


def test_archives_give_back_every_page(spark):
    same, other = "<p>é same page</p>" * 20, "<p>other</p>" * 30
    html = {7: same, 3: same, 9: other, 4: "short", 5: "short", 6: None, 8: "", 2: "\r\n\r\n" * 40}
    pages = spark.createDataFrame([(i, None if i == 9 else f"http://example.org/{i} a\n", h, 1) for i, h in html.items()],
                                  "page_id long, url string, html string, digest int")
    got = {r.page_id: r for r in warc.archived(pages, shard_bytes=500, roll_bytes=200).collect()}
    assert got.keys() == html.keys()
    for i, h in html.items():
        payload = (h or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 3) if i == 7 else ("response", None))
        assert got[i].html == (None if i == 7 else h or "")
    assert warc.archived(pages.limit(0)).count() == 0


def test_archives_fill_several_files_that_the_manifest_lists(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://example.org/", f"<p>page {i * 7919}</p>" * 9) for i in range(300)], "page_id long, url string, html string")
    files = warc.write_pages(pages, str(tmp_path), shard_bytes=20_000, roll_bytes=4_000).collect()
    names = {p.name for p in tmp_path.glob("*.warc.gz")}
    assert {f.name for f in files} == {r.name for r in spark.read.parquet(str(tmp_path / "manifest")).collect()} == names
    assert sum(f.records for f in files) == 300 and not list(tmp_path.glob("temporary/*.gz"))
    shards = {f.shard for f in files}
    assert len(shards) > 2 and len(files) >= 2 * len(shards)


@pytest.mark.parametrize("text,found", [
    ("// SPDX-License-Identifier: MIT\nint main() {}", ["MIT"]),
    ("# SPDX-License-Identifier: (GPL-2.0+ OR Apache-2.0)\nimport os", ["GPL-2.0-or-later", "Apache-2.0"]),
    ("/* SPDX-License-Identifier: GPL-2.0 */", ["GPL-2.0-only"]),
    ("SPDX-License-Identifier: Unheard-Of-1.0", []),
    ("This project is licensed under the MIT License - see the LICENSE file for details.", ["MIT"]),
    ("MIT License\n\nCopyright (c) 2020 A. Writer", ["MIT"]),
    ("The choice of a license matters. See the MIT License page for a start.", []),
])
def test_licences_by_tags_and_titles(text, found):
    assert licences.licences_in(text) == found
