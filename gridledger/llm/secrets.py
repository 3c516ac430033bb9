"""Secrets in texts: regular expressions behind a trigram index, in DataFrame functions only.

From each expression follows which trigrams a matching text must hold. The index lists the
documents of every such trigram; intersecting the lists leaves a rule's candidates, and only their
texts are searched with it. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds a secret whose ``value`` group has ``least`` characters or more."""

    kind: str
    pattern: str
    value: int = 0
    least: int = 1


# A private key reaches from its BEGIN line to its END line. Where that is missing, as in texts cut short, it reaches
# over the header and base64 lines that follow, which may be quoted, indented or joined by escaped line breaks.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_KEY_TO_END = rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_LABEL}"
_KEY_LINES = (
    r"""(?:(?:[\s"'`,;>#*|]|\\[nrt]?)*+(?:(?:Proc-Type|DEK-Info|Version|Comment|MessageID|Hash|Charset):[^\n\\]*+|[A-Za-z0-9+/=]{16,}+)"""
    r"""|(?:\\++[nr])*+(?:["'`,;\x20\t\r]*+\\?\n[\x20\t"'`>#*|]*+)?+[A-Za-z0-9+/=]++(?=["'`<\\]|[,;\x20\t\r]*+(?:\n|\Z)))*+""")

# Kinds are listed in the order in which spans with the same start are named.
RULES = [
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", rf"-----BEGIN {_KEY_LABEL}(?:{_KEY_TO_END}|{_KEY_LINES})?+"),
    SecretRule("github", r"(?:ghp_|gho_|ghu_|ghs_|ghr_|github_pat_)[A-Za-z0-9_]{36,}"),
    SecretRule("slack", r"(?:xoxa-|xoxb-|xoxp-|xoxr-|xoxs-)[A-Za-z0-9-]{10,}"),
]
BASE_KINDS = ("assign", "access", "hex")
BLOCK = 200
_NO_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _literals(tokens) -> list[str]:
    """Texts that a pattern may require, one per way through its alternatives; a line break stands for anything."""
    ways = [""]
    for token, value in tokens:
        name = str(token)
        if name == "LITERAL":
            parts = [chr(value)]
        elif name == "SUBPATTERN":
            parts = _literals(value[-1])
        elif name == "BRANCH":
            parts = [way for branch in value[1] for way in _literals(branch)]
        elif name == "MAX_REPEAT" and value[0] > 0:
            parts = [f"{way}\n" for way in _literals(value[2])]
        else:
            parts = ["\n"]
        ways = [way + part for way in ways for part in parts]
    return ways


def trigram_query(pattern: str) -> list[list[str]] | None:
    """Trigrams of lower-cased texts that ``pattern`` needs: all of one of the lists. None: it may match without any."""
    ways = [{run[i:i + 3] for run in way.lower().split("\n") for i in range(len(run) - 2)} for way in _literals(re._parser.parse(pattern))]
    return sorted(map(sorted, ways)) if all(ways) else None


def candidates(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """(candidate_id, kinds): the rules that may match each document, by the trigram index."""
    queries = {(rule.kind, i): way for rule in rules for i, way in enumerate(trigram_query(rule.pattern) or [])}
    trigrams = sorted({t for way in queries.values() for t in way})
    low = docs.select("doc_id", F.inline(F.array(F.struct(F.lower("text").alias("low")))))
    postings = low.select("doc_id", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))).alias("trigram"))
    # Which queries a trigram belongs to, and how many trigrams each needs: as large as the rules.
    asked = docs.sparkSession.createDataFrame(
        [(t, kind, i, len(way)) for (kind, i), way in queries.items() for t in way], "trigram string, kind string, way int, needed int")
    whole = postings.join(F.broadcast(asked), "trigram").groupBy("doc_id", "kind", "way").agg(
        F.count_distinct("trigram").alias("held"), F.first("needed").alias("needed")).where("held = needed")
    return whole.groupBy(F.col("doc_id").alias("candidate_id")).agg(F.collect_set("kind").alias("kinds"))


def _with_earlier(items: Column, value, join, start: Column, emit) -> Column:
    """``emit(earlier, item)`` for each item of an array, where ``earlier`` joins the values of all items before it.

    Appending to an array copies it. Blocks of fixed length keep these copies short, so the time
    grows with the number of items.
    """
    total = lambda block, first: F.aggregate(block, first, lambda sofar, item: join(sofar, value(item)))
    empty = F.array().cast("array<int>")

    def run(all_items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_items) - 1) / BLOCK).cast("int")), lambda i: F.slice(all_items, i * BLOCK + 1, BLOCK))
        befores = lambda b: F.aggregate(b, F.struct(start.alias("at"), empty.alias("list")), lambda s, block: F.struct(
            total(block, s["at"]).alias("at"), F.concat(s["list"], F.array(s["at"])).alias("list")), lambda s: s["list"])
        items_before = lambda block, first: F.aggregate(block, F.struct(first.alias("at"), empty.alias("list")), lambda s, item: F.struct(
            join(s["at"], value(item)).alias("at"), F.concat(s["list"], F.array(s["at"])).alias("list")), lambda s: s["list"])
        listed = lambda b: F.flatten(F.zip_with(b, befores(b), items_before))
        return F.zip_with(F.transform(F.array(blocks), listed)[0], all_items, emit)

    return F.transform(F.array(items), run)[0]


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """A rule's matches, leftmost first: positions follow from the lengths of what lies between them."""
    pattern, none = F.lit(rule.pattern), F.array().cast(_NO_SPANS)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"))
    sizes = F.transform(parts, lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.coalesce(F.length(p["hit"]), F.lit(0)).alias("hit"),
                                                  F.coalesce(F.length(p["value"]) >= rule.least, F.lit(False)).alias("found")))

    def span(before: Column, part: Column) -> Column:
        start = before + part["gap"]
        return F.when(part["found"], F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + part["hit"]).alias("end"), F.lit(rule.kind).alias("kind")))

    spans = F.array_compact(_with_earlier(sizes, lambda p: p["gap"] + p["hit"], lambda a, b: a + b, F.lit(0), span))
    return F.when(F.rlike(text, pattern), spans).otherwise(none)


def with_secrets(docs: DataFrame, rules: list[SecretRule] = RULES) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc`` with its secrets: ``spans`` of start, rank, end and kind.

    Positions count code points from 0, ends are exclusive, and spans are sorted by start, then in
    the order of the rules. Matches of one rule don't overlap; those of different rules may. Null
    and empty texts have no spans. Repeated rows are kept, and ids may be null or repeated.
    """
    found = candidates(docs, rules)
    rows = docs.select(F.struct("*").alias("doc")).join(found, F.col("doc.doc_id").eqNullSafe(F.col("candidate_id")), "left")
    text, none = F.coalesce("doc.text", F.lit("")), F.array().cast(_NO_SPANS)
    by_rule = [
        _spans(text, rule, rank) if trigram_query(rule.pattern) is None
        else F.when(F.array_contains("kinds", rule.kind), _spans(text, rule, rank)).otherwise(none)
        for rank, rule in enumerate(rules)]
    return rows.select("doc", F.inline(F.array(F.struct(F.array_sort(F.concat(*by_rule)).alias("spans")))))


def named_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(docs: DataFrame, mask: str = "[SECRET]", rules: list[SecretRule] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; other texts and columns stay as they are."""
    # Four bytes for every character, so that a piece is found without counting the characters before it.
    wide = F.encode("doc.text", "UTF-32")
    piece = lambda data, start, end: F.decode(F.substring(data, start * 4 + 1, (end - start) * 4), "UTF-32")
    gaps = F.array_compact(_with_earlier(F.col("spans"), lambda s: s["end"], lambda a, b: F.greatest(a, b), F.lit(0), lambda before, s: F.when(
        s["start"] >= before, F.struct(before.alias("start"), s["start"].alias("end")))))
    last = F.array_max(F.transform("spans", lambda s: s["end"]))
    clean = F.transform(F.array(wide), lambda data: F.concat(
        F.array_join(F.transform(gaps, lambda g: F.concat(piece(data, g["start"], g["end"]), F.lit(mask))), ""),
        piece(data, last, F.length("doc.text"))))[0]
    text = F.when(F.size("spans") > 0, clean).otherwise(F.col("doc.text"))
    return with_secrets(docs, rules).select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
