"""Token counts of whole texts under a given tokenizer, without keeping any tokens.

A text is cut where one space stands between two other characters that aren't white space. No
token or special string reaches over such a place, so the counts of the parts add up to that of
the text. Parts repeat a lot; each different one is encoded once per task while memory allows.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
UNSAFE = re.compile(r"\s\s|^\s|\s$")
KEPT_PARTS = 1_000_000
BATCH_CHARS = 4_000_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _encoder(name: str, model: bytes):
    """A function from texts to token counts, without added begin, end or special tokens."""
    if name.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=model)
        # A text's start stands for a space, so that of a later part is left out.
        return lambda parts: [len(x) for x in pieces.encode([p[1:] if p[:1] == " " else p for p in parts], num_threads=1)]
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda parts: [len(x) for x in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]


def _count_batch(texts: list[str], known: dict[str, int], encode) -> list[int]:
    """Counts of a few texts; ``known`` keeps the counts of parts. Later parts carry the space before them."""
    split = []
    for text in texts:
        first, *later = SAFE_CUT.split(text) if UNSAFE.search(text) else text.split(" ")
        split.append((first, later))
    new = {f" {part}" for part in set().union(*(later for _, later in split)) if part not in known}
    if len(known) + len(new) > KEPT_PARTS:
        known.clear()
        new = {f" {part}" for part in set().union(*(later for _, later in split))}
    new = list(new)
    known.update(zip((part[1:] for part in new), encode(new)))
    firsts = encode([first for first, _ in split])
    return [count + sum(map(known.__getitem__, later)) for count, (_, later) in zip(firsts, split)]


def token_count(text: Column, tokenizer: str | None = None) -> Column:
    """Number of tokens of every whole text; null and empty texts have 0.

    ``tokenizer`` is the path of a ``tokenizers`` file (.json) or a ``sentencepiece`` model
    (.model) that the driver can read; executors get its bytes with the task. Texts are encoded in
    batches of about equal length.
    """
    path = tokenizer or default_tokenizer()
    with open(path, "rb") as file:
        model = file.read()

    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, known = _encoder(path, model), {}
        for batch in batches:
            counts, waiting, chars = [], [], 0
            for text in batch:
                waiting.append(text or "")
                chars += len(waiting[-1])
                if chars >= BATCH_CHARS:
                    counts += _count_batch(waiting, known, encode)
                    waiting, chars = [], 0
            yield pd.Series(counts + _count_batch(waiting, known, encode), dtype="int64")

    return count(text)
