"""Mixing document sources to target weights by Pareto order sampling.

Every source gets a share of all words by its weight. Each document has its own expected number of
copies, which adds up to that share: whole copies are certain, and the fraction that remains is the
probability of one more. For these the documents are ranked by their random odds divided by
their inclusion odds, and taken in that order until the share is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"
RANK_BINS = 4096


def word_count(text: Column) -> Column:
    """Words of a text, runs without ASCII white space; 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Words that each source gives to a mix as large as all sources together.

    ``sizes`` has one row per source: source, source_size and a positive weight. Words are shared
    by weight; no source gives more than ``max_repeats`` times its size, and what it can't give is
    shared by the others. Adds ``target``. The level at which all shares fit is the largest of
    those found by filling up the sources one after the other, those first that run out first.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    filled = Window.orderBy(cap / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    level = F.max("level").over(everything)
    return (sizes.withColumn("level", left / open_weight)
            .withColumn("target", F.least(cap, level * F.col("weight"))).drop("level"))


def cycling_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for sources in code-point order, null last. One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (place - 1) % cycle + 1)


def expected_copies(strata: DataFrame, max_repeats: int = 3) -> DataFrame:
    """How often each document of a stratum is expected in the mix, so that every source meets its target.

    ``strata`` has source, target, wanted (how much a document is wanted, compared with others of
    its source) and words (of all the stratum's documents, more than 0). ``copies`` grows in
    proportion to ``wanted`` up to ``max_repeats``. The factor is found by filling up a source's
    strata one after the other, the most wanted first: it is the largest of those that result.
    """
    most = Window.partitionBy("source").orderBy(F.desc("wanted"))
    full = F.coalesce(F.sum("words").over(most.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * F.lit(float(max_repeats))
    open_ = F.sum(F.col("words") * F.col("wanted")).over(most.rowsBetween(0, Window.unboundedFollowing))
    factor = F.max("factor").over(Window.partitionBy("source"))
    copies = F.round(F.least(F.lit(float(max_repeats)), factor * F.col("wanted")), 9)
    return strata.withColumn("factor", (F.col("target") - full) / open_).withColumn("copies", copies).drop("factor")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = 3, seed: int = 7) -> DataFrame:
    """How many times the mix takes each document.

    ``weights`` has source and weight, one row per source; without it weights are 1, 2 and 3 in
    turn. Sources that it leaves out give nothing. Within a source longer documents are wanted
    more: the copies expected of a document grow with the number of binary digits of its size. It
    is taken as many whole times for certain; what remains is the probability of one more copy,
    drawn by Pareto order sampling.

    Returns doc_id, source, size (words; null text: 0), source_size, target, expected (copies),
    copies and taken (size times copies) for every row of ``docs``, repeated rows included; the
    same input gives the same mix. A null source is a source of its own. Documents without words
    are never taken. A last document that fits the remaining gap best closes each sample, so a
    source's taken words differ from its target by less than one document.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = written(sizes.withColumn("wanted", F.length(F.bin("size")).cast("int")), "sizes")
    strata = written(sizes.groupBy("source", "wanted").agg(F.sum("size").alias("words")), "strata")
    by_source = strata.groupBy("source").agg(F.sum("words").alias("source_size"))
    if weights is None:
        weighted = cycling_weights(by_source)
    else:
        given = weights.select(F.col("source").alias("given"), "weight").where("weight > 0")
        weighted = by_source.join(given, F.col("source").eqNullSafe(F.col("given"))).drop("given")
    targets = source_targets(weighted, max_repeats).withColumnRenamed("source", "from")
    strata = expected_copies(strata.where("words > 0").join(targets, F.col("source").eqNullSafe(F.col("from"))), max_repeats)
    whole = F.floor("copies")
    rest = F.sum(F.col("chance") * F.col("words")).over(Window.partitionBy("source"))
    plan = strata.withColumns({"whole": whole, "chance": F.col("copies") - whole}).withColumn("rest", rest).select(
        F.col("source").alias("from"), F.col("wanted").alias("stratum"), F.col("copies").alias("expected"), "whole", "chance", "rest")
    plan, targets = written(plan, "plan"), written(targets.select("from", "source_size", "target"), "targets")

    def with_sources(rows: DataFrame, per_source: DataFrame) -> DataFrame:
        return rows.join(per_source, F.col("source").eqNullSafe(F.col("from")), "left").drop("from")

    # Uniform in (0, 1) from 52 bits of a hash, so that every run draws the same numbers.
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "source", "size", F.lit(seed)), 12) + 0.5) / float(1 << 52)
    odds = (draw / (1 - draw)) / (F.col("chance") / (1 - F.col("chance")))
    same = F.col("source").eqNullSafe(F.col("from")) & (F.col("wanted") == F.col("stratum"))
    ranked = with_sources(sizes, targets).join(plan, same, "left").drop("from", "stratum").withColumn("rank", F.when(F.col("chance") > 0, odds))
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") / (1 + F.col("rank")) * RANK_BINS))

    # Where the sample ends: first the bin of ranks, then the place among that bin's documents.
    earlier = Window.partitionBy("source").orderBy("bin")
    bins = (ranked.where("rank IS NOT NULL").groupBy("source", "bin").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
            .withColumn("before", F.sum("words").over(earlier) - F.col("words")))
    last = bins.where("before <= rest").groupBy(F.col("source").alias("from")).agg(
        F.max("bin").alias("last_bin"), F.max("before").alias("before"))
    inside = with_sources(ranked, last).where("bin = last_bin").withColumn(
        "reached", F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")))
    ends = inside.where("reached <= rest").groupBy(F.col("source").alias("inner")).agg(
        F.max("rank").alias("last_rank"), F.max("reached").alias("reached"))
    ends = last.join(ends, F.col("from").eqNullSafe(F.col("inner")), "left").select(
        "from", "last_bin", "last_rank", F.coalesce("reached", "before").alias("reached"))
    sampled = (F.col("bin") < F.col("last_bin")) | (F.col("bin") == F.col("last_bin")) & (F.col("rank") <= F.col("last_rank"))
    chosen = with_sources(ranked, written(ends, "ends")).withColumn("sampled", F.coalesce(sampled, F.lit(False)))

    gap = F.col("rest") - F.col("reached")
    closing = (chosen.where(~F.col("sampled") & F.col("rank").isNotNull() & (F.abs(F.col("size") - gap) < gap)).groupBy(F.col("source").alias("from"))
               .agg(F.min(F.struct(F.abs(F.col("size") - gap).alias("off"), "rank", "doc_id")).alias("closing")))
    closes = F.col("closing.rank").eqNullSafe(F.col("rank")) & F.col("closing.doc_id").eqNullSafe(F.col("doc_id"))
    extra = F.col("sampled") | F.coalesce(F.col("closing").isNotNull() & closes, F.lit(False))
    copies = F.coalesce(F.col("whole") + extra.cast("long"), F.lit(0))
    return with_sources(chosen, closing).select(
        "doc_id", "source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"),
        F.coalesce("expected", F.lit(0.0)).alias("expected"), copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed_documents(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The documents of the mix, each repeated as often as the mix takes it; columns as in ``docs``.

    Rows are told apart by doc_id, source and size, as in the draw itself, so ids may be null or repeated.
    """
    key = ["doc_id", "source", "size"]
    copies = mix_sources(docs, weights).where("copies > 0").groupBy(*[F.col(c).alias(f"taken_{c}") for c in key]).agg(
        F.max("copies").cast("int").alias("copies"))
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("doc"))
    same = [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in key]
    return rows.join(copies, same).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
