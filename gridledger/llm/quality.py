"""Document quality as a sparse rule ensemble.

Shallow trees over text statistics propose rules (the conditions on each path), logistic regression
with a lasso penalty keeps the few that matter, and these become one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.scratch import written

WORDS = r"[\x20\x09-\x0D]+"
STATISTICS = ["words", "word_length", "capitals", "symbols", "distinct_words", "short_words", "lines"]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add what rules look at, computed from the whole text once: a struct column per text, laid out as columns.

    A null text counts as empty. Shares are of all characters or words. The statistics pass through
    ``inline``, over which Spark moves no filter, so conditions on them don't compute them again.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORDS), lambda w: w != "")
    chars = F.greatest(F.length(text), F.lit(1))
    share = lambda pattern: (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))) / chars
    first = F.struct(
        words.alias("word_list"), chars.cast("double").alias("chars"),
        share(r"\p{Lu}+").alias("capitals"), share(r"[^\p{L}\p{N}\s]+").alias("symbols"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("double").alias("lines"))
    count = F.greatest(F.size("word_list"), F.lit(1))
    second = F.struct(
        F.size("word_list").cast("double").alias("words"), (F.col("chars") / count).alias("word_length"),
        (F.size(F.array_distinct("word_list")) / count).alias("distinct_words"),
        (F.size(F.filter("word_list", lambda w: F.length(w) <= 3)) / count).alias("short_words"))
    return docs.select("*", F.inline(F.array(first))).select("*", F.inline(F.array(second))).drop("word_list", "chars")


@dataclass(frozen=True)
class Rule:
    """All of some conditions (statistic, whether above, threshold) hold; ``weight`` adds to the log odds."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        return reduce(and_, [F.col(name) > at if above else F.col(name) <= at for name, above, at in self.conditions])


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[Rule, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality, from the statistics columns."""
        odds = reduce(add, [F.when(rule.column(), rule.weight).otherwise(0.0) for rule in self.rules], F.lit(self.intercept))
        return 1 / (1 + F.exp(-odds))


def _paths(node, conditions: tuple = ()) -> set[tuple]:
    """The conditions of every path from a tree's root to one of its nodes."""
    found = {conditions} if conditions else set()
    if node.subtreeDepth() == 0:
        return found
    name, at = STATISTICS[node.split().featureIndex()], node.split().threshold()
    return found | _paths(node.leftChild(), (*conditions, (name, False, at))) | _paths(node.rightChild(), (*conditions, (name, True, at)))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, trees: int = 12, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """A rule ensemble learnt from labelled documents.

    ``labels`` has doc_id and quality (0 or 1); rows with nulls are left out. At most
    ``sample_rows`` labelled documents are used, those whose ids hash lowest, so the fit costs the
    same for any corpus. Without both labels the model gives every document their share.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").cast("double").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).withColumnRenamed("doc_id", "labelled_id")
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled_id"))
    rows = written(with_statistics(labelled).select("label", *STATISTICS), "sample").coalesce(4).cache()
    count, mean = rows.agg(F.count("*"), F.avg("label")).first()
    if not count or mean in (0.0, 1.0):
        return RuleModel((), 0.0 if not count else (10.0 if mean else -10.0))
    points = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(points)
    paths = sorted(set().union(*(_paths(tree._java_obj.rootNode()) for tree in forest.trees)))
    rules = [Rule(path) for path in paths]
    holds = rows.select("label", *[rule.column().cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    holds = VectorAssembler(inputCols=holds.columns[1:], outputCol="features").transform(holds).select("label", "features").cache()
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(holds)
    holds.unpersist()
    rows.unpersist()
    kept = tuple(Rule(rule.conditions, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w)
    return RuleModel(kept, float(lasso.intercept))


def held_out() -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id. Null ids are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc`` with quality_score (0 to 1) and good_quality (score of ``threshold`` or more).

    Only labels of documents that aren't held out are learnt. Empty and null texts get a score
    like any other, and repeated rows get equal scores.
    """
    model = fit(docs, labels.where(~held_out()))
    rows = with_statistics(docs.select(F.struct("*").alias("doc"), "text")).withColumn("quality_score", model.score())
    return rows.select("doc", "quality_score", (F.col("quality_score") >= threshold).alias("good_quality"))
