"""Monthly unit statistics on hand-built unit-interval rows with hand-computed answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wattlake.operators.metrics import capacity_factor, energy_volume, volume_weighted_price
from wattlake.plans.plant import plant_stats_from_intervals

SCHEMA = ("duid string, settlementdate timestamp_ntz, regionid string, maxcapacity double, "
          "scadavalue double, trading_totalcleared double, dispatch_rrp double, "
          "trading_rrp double, totaldemand double")


def intervals(spark, month_start, output, price=None, demand=None, trading=None, cap=68.0):
    """Unit-interval rows for one unit, 5 minutes apart from ``month_start`` + 5 min.

    ``trading`` maps a row index to (half-hour load, trading price).
    """
    rows = []
    for i, mw in enumerate(output):
        load, tprice = (trading or {}).get(i, (None, None))
        c = cap[i] if isinstance(cap, list) else cap
        rows.append(("U1", month_start + dt.timedelta(minutes=5 * (i + 1)), "R1", c, mw, load,
                     None if price is None else price[i], tprice,
                     None if demand is None else demand[i]))
    return spark.createDataFrame(rows, SCHEMA)


def stats(spark, rows):
    return {r["month"]: r.asDict() for r in plant_stats_from_intervals(rows).collect()}


def test_capacity_factor_and_volume(spark):
    rows = intervals(spark, dt.datetime(2024, 1, 1), [8.0, 9.0, 50.0, 11.0, 10.0])
    row = rows.agg(capacity_factor(F.col("scadavalue"), F.col("maxcapacity")).alias("cf"),
                   energy_volume(F.col("scadavalue")).alias("mwh")).first()
    assert row["cf"] == pytest.approx(0.258823529)
    assert row["mwh"] == pytest.approx(88 / 12)


@pytest.mark.parametrize("volume,price,expected", [
    ([55.0, 0.0, None, 60.0, 40.0], [88.0, 90.0, -100.0, -100.0, 50.0], 5.419354839),
    ([8.0, 9.0, 50.0, 11.0, 10.0, 0.0], [80.0, 90.0, 89.0, 111.0, 110.0, 75.0], 93.42045455),
    ([20.0, 80.0, None, None], [80.0, 100.0, None, None], 96.0),
])
def test_volume_weighted_price(spark, volume, price, expected):
    df = spark.createDataFrame(list(zip(volume, price)), "v double, p double")
    got = df.agg(volume_weighted_price(F.col("v"), F.col("p"))).first()[0]
    assert got == pytest.approx(expected)


def test_volume_without_price_stays_in_denominator(spark):
    df = spark.createDataFrame([(10.0, 100.0), (10.0, None)], "v double, p double")
    assert df.agg(volume_weighted_price(F.col("v"), F.col("p"))).first()[0] == 50.0


def test_zero_volume_gives_null_price(spark):
    df = spark.createDataFrame([(0.0, 100.0), (None, 5.0)], "v double, p double")
    assert df.agg(volume_weighted_price(F.col("v"), F.col("p"))).first()[0] is None


def test_monthly_stats_two_months(spark):
    jan = intervals(spark, dt.datetime(2024, 1, 1), [8.0, 9.0, 50.0], [112.0, 97.0, 102.0],
                    [1000.0, 1020.0, 1100.0], trading={1: (111.0, 115.0)})
    feb = intervals(spark, dt.datetime(2024, 2, 1), [11.0, 10.0, 0.0], [81.0, 85.0, 91.0],
                    [990.0, 1100.0, 897.0], trading={2: (250.0, 250.0)})
    got = stats(spark, jan.unionByName(feb))
    expected = {
        "2024-01": (0.328431373, 67 / 12, 115.0, 102.5223881, 0.735294118, 0.735294118),
        "2024-02": (0.102941176, 21 / 12, 250.0, 82.9047619, 0.147058824, 0.147058824),
    }
    cols = ("capacity_factor", "volume", "trading_vwap", "dispatch_vwap",
            "nodal_peak_capacity_factor", "nodal_90th_percentile_capacity_factor")
    for month, values in expected.items():
        for c, v in zip(cols, values):
            assert got[month][c] == pytest.approx(v), (month, c)


@pytest.mark.parametrize("third,expected", [(50.0, 50 / 68), (None, 0.0)])
def test_peak_capacity_factor(spark, third, expected):
    rows = intervals(spark, dt.datetime(2024, 1, 1), [8.0, 9.0, third, 11.0, 10.0, 0.0],
                     demand=[10.0, 20.0, 99.0, 30.0, 40.0, 50.0])
    assert stats(spark, rows)["2024-01"]["nodal_peak_capacity_factor"] == pytest.approx(expected)


@pytest.mark.parametrize("top,expected", [(90.0, (90 / 68 + 50 / 68) / 2), (None, (50 / 68) / 2)])
def test_top_decile_capacity_factor(spark, top, expected):
    output = [1.0] * 10 + [top, 50.0]
    demand = [float(i) for i in range(10)] + [200.0, 150.0]
    rows = intervals(spark, dt.datetime(2024, 1, 1), output, demand=demand)
    got = stats(spark, rows)["2024-01"]["nodal_90th_percentile_capacity_factor"]
    assert got == pytest.approx(expected)


def test_top_decile_tie_goes_to_the_earlier_row(spark):
    output = [1.0] * 9 + [20.0, 90.0, 50.0]
    demand = [float(i) for i in range(9)] + [150.0, 200.0, 150.0]
    cap = [68.0] * 9 + [None, 68.0, 68.0]
    rows = intervals(spark, dt.datetime(2024, 1, 1), output, demand=demand, cap=cap)
    got = stats(spark, rows)["2024-01"]["nodal_90th_percentile_capacity_factor"]
    assert got == pytest.approx(90 / 68)


def test_midnight_on_the_first_counts_in_the_new_month(spark):
    rows = spark.createDataFrame(
        [("U1", dt.datetime(2024, 2, 1), "R1", 10.0, 5.0, None, None, None, None)], SCHEMA)
    assert list(stats(spark, rows)) == ["2024-02"]
