"""Values carried along an order, against plain loops."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from wattlake.functions.time import market_day_of_end
from wattlake.operators.running import carry_forward, running_total

START = dt.datetime(2024, 7, 30)


@pytest.mark.parametrize("block_minutes", [60, 24 * 60])
def test_each_row_gets_the_latest_record(spark, block_minutes):
    """One key holds half of all rows; another has no record, and some records come after all rows."""
    draw = random.Random(3)

    def when():
        return START + dt.timedelta(minutes=draw.randrange(0, 5 * 1440, 5))
    rows = [(draw.choice(["busy"] * 5 + ["a", "b", "none", None]), when(), k) for k in range(600)] + [("a", None, -1)]
    records = {(k, when()): (n, None if n % 4 == 0 else f"v{n}") for n, k in enumerate(["busy", "a", "b", None] * 12)}
    records[("b", START + dt.timedelta(days=40))] = (99, "late")
    found = carry_forward(
        spark.createDataFrame(rows, "key string, t timestamp_ntz, n long"),
        spark.createDataFrame([(*k, *v) for k, v in records.items()], "key string, since timestamp_ntz, version long, text string"),
        ["key"], "t", "since", block_minutes)
    expected = []
    for key, t, n in rows:
        since = max((s for k, s in records if k == key and t and s <= t), default=None)
        expected.append((key, t, n, since, *(records[key, since] if since else (None, None))))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_running_totals_cross_blocks_and_share_ties(spark):
    draw = random.Random(4)
    rows = [(draw.choice(["x", "x", "x", None]), float(draw.randrange(-500, 900)), draw.randrange(100)) for _ in range(500)]
    found = running_total(spark.createDataFrame(rows, "key string, price double, mw long"), ["key"], "price", "mw", "total",
                          F.floor(F.col("price") / 100))
    expected = [(*r, sum(m for k, p, m in rows if k == r[0] and p <= r[1])) for r in rows]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_the_stamp_at_four_closes_the_market_day(spark):
    rows = spark.createDataFrame([(dt.datetime(2024, 8, 1, 4, 0),), (dt.datetime(2024, 8, 1, 4, 5),)], "t timestamp_ntz")
    assert [r[0].day for r in rows.select(market_day_of_end(F.col("t"))).collect()] == [31, 1]
