"""Properties: alignment equals chained full outer joins; input order and partitioning change nothing."""

from functools import reduce

from pyspark.sql import functions as F

from gridledger.operators import curves
from gridledger.operators import settlement as ops
from gridledger.plans.inputs import Inputs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_alignment_equals_chained_full_outer_joins(spark, sf0001):
    i = Inputs(spark, sf0001)
    winners = curves.winning_lines(curves.mapped_lines(i.ledger, i.instruments)).where(F.col("feed") == "power")
    names = [x.column_name for x in curves.instrument_list(i.instruments, "power")]
    per_series = [winners.where(F.col("series") == n).select("trade_date", "strip", F.col("price").alias(n))
                  for n in names]
    chained = reduce(lambda a, b: a.join(b, ["trade_date", "strip"], "full"), per_series)
    aligned = curves.power_curves(i.ledger, i.instruments).drop("primary_key")
    assert _rows(aligned.select("trade_date", "strip", *names)) == _rows(chained.select("trade_date", "strip", *names))


def test_input_order_and_partitioning_change_nothing(spark, sf0001):
    i = Inputs(spark, sf0001)
    base = _rows(curves.gas_curves(i.ledger, i.instruments))
    shuffled = i.ledger.orderBy(F.rand(11)).repartition(13)
    assert _rows(curves.gas_curves(shuffled, i.instruments)) == base
    daily = _rows(ops.daily_settlement(i.revenue, i.generation, i.responses, i.plants))
    again = ops.daily_settlement(i.revenue.repartition(7).orderBy(F.rand(3)), i.generation.repartition(5),
                                 i.responses.repartition(3), i.plants)
    assert _rows(again) == daily
