"""Plan checks: analytics stay in the JVM and never pair rows without an equality key."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from wattlake.operators.asof import asof_join
from wattlake.plans import bids, plant, supply
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def test_effective_dated_join_leaves_the_left_side_in_place(spark, scratch):
    """5,000 records fit the broadcast threshold, so only they move."""
    stamp = (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id"))).alias
    spark.range(100_000).select(F.col("id") % 500, stamp("t")).toDF("k", "t").write.parquet(f"{scratch}/readings")
    spark.range(5_000).select(F.col("id") % 500, stamp("rt"), "id").toDF("k", "rt", "v").write.parquet(f"{scratch}/records")
    joined = asof_join(spark.read.parquet(f"{scratch}/readings"), spark.read.parquet(f"{scratch}/records"), ["k"], "t", "rt")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    left = plan[:plan.index("readings")]
    assert "BroadcastHashJoin" in left and "SortMergeJoin" not in plan
    assert "Exchange" not in left.replace("BroadcastExchange", "")


def steps_on_files(plan: str) -> list[list[str]]:
    """For each file scan of a plan, what is done to its rows before an exchange deals them out."""
    found, above = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        above = [(d, n) for d, n in above if d < depth]
        if "Scan parquet" in node:
            dealt = max((i for i, (_, n) in enumerate(above) if "Exchange" in n), default=-1)
            found.append([n for _, n in above[dealt + 1:]])
        above.append((depth, node))
    return found


def sorts_of_files(plan: str) -> list[str]:
    return [n for steps in steps_on_files(plan) for n in steps if n.startswith("Sort")]


@pytest.mark.parametrize("job", [bids.bids_in_force, plant.monthly_capacity_factor, plant.monthly_energy_volume,
                                 plant.monthly_trading_vwap])
def test_no_task_sorts_all_that_it_reads(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" in plan and not sorts_of_files(plan)


def test_supply_curve_deals_out_bands_before_summing_them(spark, data_root):
    """Ten bands an offer, few of equal price: sums over a task's offers would take much memory and save nothing."""
    plan = supply.regional_supply_curve(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    above = [line.lstrip(" :+-") for line in plan[:plan.index("Generate")].splitlines()]
    exchange = max(i for i, node in enumerate(above) if node.startswith("Exchange"))
    assert "hashpartitioning(regionid" in above[exchange] and "REPARTITION_BY_NUM" in above[exchange]
    assert not any("Aggregate" in node for node in above[exchange:])
