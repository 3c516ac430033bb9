"""Packing documents into training batches with as little padding as possible.

Documents are cut into pieces of at most the model's context in tokens, pieces of similar length
share a bucket, and every piece is padded to its bucket's length. Dynamic programming over the
histogram of all lengths picks the bucket lengths that pad least in total.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridledger.llm.scratch import written

# How byte-level BPE vocabularies of this kind split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
PART_CHARS = 50_000
SHARD_ROWS = 100_000


def best_lengths(histogram: dict[int, int], buckets: int) -> list[int]:
    """The ``buckets`` lengths that minimise padding if every piece is padded to the next of them."""
    top = max(histogram, default=1)
    counts = np.zeros(top + 1)
    for length, count in histogram.items():
        counts[max(length, 1)] += count
    rows = np.cumsum(counts)
    # Padded tokens when lengths up to b have buckets; cut[k][b] is where the bucket below b ends.
    total, cuts = np.where(np.arange(top + 1) == 0, 0.0, np.inf), []
    for _ in range(buckets):
        cut, new = np.zeros(top + 1, int), np.zeros(top + 1)
        for b in range(1, top + 1):
            cost = total[:b] + b * (rows[b] - rows[:b])
            cut[b] = int(cost.argmin())
            new[b] = cost[cut[b]]
        total = new
        cuts.append(cut)
    lengths, b = [], top
    for cut in reversed(cuts):
        if b > 0 and rows[b] > rows[cut[b]]:
            lengths.append(b)
        b = int(cut[b])
    return sorted(lengths) or [top]


def text_parts(text: str) -> Iterator[str]:
    """Parts of a long text that have the same tokens as the whole.

    They end before a single space between two words. Only where 50,000 characters hold no such
    place, the text is cut regardless: the tokenizer can't take endless white space.
    """
    start = 0
    while len(text) - start > 2 * PART_CHARS:
        safe = SAFE_CUT.search(text, start + PART_CHARS, start + 2 * PART_CHARS)
        end = safe.start() if safe else start + 2 * PART_CHARS
        yield text[start:end]
        start = end
    yield text[start:]


class Cutter:
    """Cuts texts into pieces of at most ``max_length`` tokens, never inside a character."""

    def __init__(self, ranks: bytes, max_length: int):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.inside_character = {rank for token, rank in tokens.items() if 0x80 <= token[0] < 0xC0}
        self.max_length = max_length

    def cut(self, text: str) -> list[tuple[int, str]]:
        """(tokens, text) of the consecutive pieces of ``text``; tokens are those of the whole text."""
        pieces, tokens = [], []
        for part in text_parts(text):
            tokens += self.encoding.encode_ordinary(part)
            while len(tokens) > self.max_length:
                end = self.max_length
                while tokens[end] in self.inside_character:
                    end -= 1
                pieces.append((end, self.encoding.decode(tokens[:end])))
                tokens = tokens[end:]
        return [*pieces, (len(tokens), self.encoding.decode(tokens) if pieces else text)]


def pieces(docs: DataFrame, ranks: bytes, max_length: int, with_text: bool) -> DataFrame:
    """doc_id, piece (from 0), n_tokens and, if wanted, text of every piece of every document."""
    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
              T.StructField("n_tokens", T.IntegerType()), T.StructField("text", T.StringType())]
    schema = T.StructType(fields if with_text else fields[:-1])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cutter = Cutter(ranks, max_length)
        for batch in batches:
            rows = [(i, n, *part) for i, text in enumerate(batch["text"]) for n, part in enumerate(cutter.cut(text))]
            index, piece, tokens, texts = zip(*rows) if rows else ((), (), (), ())
            out = {"doc_id": batch["doc_id"].take(list(index)).array, "piece": piece, "n_tokens": tokens}
            yield pd.DataFrame(out | ({"text": texts} if with_text else {}))

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(cut, schema)


def pack(docs: DataFrame, max_length: int = 2048, buckets: int = 12, batch_tokens: int = 32_768,
         with_text: bool = False, vocabulary: str | None = None) -> DataFrame:
    """Training batches of all documents.

    Returns one row per piece of a document: doc_id, piece, n_tokens, bucket_length (what the piece
    is padded to), batch (number within its bucket) and slot (place in the batch), and with
    ``with_text`` the piece's text. A batch of a bucket holds as many pieces as fit in
    ``batch_tokens`` padded tokens; only a bucket's last batch may hold fewer. ``vocabulary`` is the
    path of a file of byte-level BPE ranks that the driver can read, by default
    ``byte_bpe_50k.tiktoken`` in the folder ``TOKENIZER_DIR``; strings of special tokens are plain
    text. ``max_length`` is at least 4, so that every character fits. Null and empty texts are
    pieces of 0 tokens. Repeated rows are packed as often as they occur. Texts are encoded once and
    their pieces written to the shared folder. Only the histogram, at most ``max_length`` + 1 rows,
    and the shard counts reach the driver or a window; pieces are numbered within shards of a bucket.
    """
    if max_length < 4:
        raise ValueError("a piece must have room for 4 tokens, as one character may need them")
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        cut = written(pieces(docs, file.read(), max_length, with_text), "pieces")
    histogram = {r.n_tokens: r["count"] for r in cut.groupBy("n_tokens").count().collect()}
    chosen = best_lengths(histogram, buckets)
    held = {b: sum(c for n, c in histogram.items() if a < max(n, 1) <= b) for a, b in zip([0, *chosen], chosen)}

    bucket, shards = F.lit(chosen[-1]), F.lit(1)
    for b in reversed(chosen):
        bucket = F.when(F.col("n_tokens") <= b, b).otherwise(bucket)
    for b in chosen:
        shards = F.when(F.col("bucket_length") == b, held[b] // SHARD_ROWS + 1).otherwise(shards)
    dealt = cut.withColumn("bucket_length", bucket).withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), shards))

    key = ["bucket_length", "shard"]
    before = Window.partitionBy("bucket_length").orderBy("shard")
    starts = dealt.groupBy(*key).count().select(*key, (F.sum("count").over(before) - F.col("count")).alias("start"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64("piece", "doc_id"), "doc_id", "piece")) - 1
    rows = dealt.withColumn("place", place).join(starts, key)
    number, size = F.col("start") + F.col("place"), F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_length")), F.lit(1))
    return rows.select("doc_id", "piece", "n_tokens", "bucket_length", F.floor(number / size).alias("batch"),
                       (number % size).cast("int").alias("slot"), *(["text"] if with_text else []))
