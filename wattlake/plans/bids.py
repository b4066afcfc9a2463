"""Bids: offers in force, band unpivoting, bid stacks, and market-time columns.

Volume offers restate every interval from a chosen one to the end of the
market day, and rebids repeat them; the offer in force for an interval is
the latest one made.  Prices are daily, one set of ten bands per unit, bid
type, direction and market day, and apply from 04:05 of the market day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.functions.time import (clamp_open_end, interval_start, market_day,
                                     month_label, period_to_timestamp, price_from)
from wattlake.operators.asof import asof_join
from wattlake.operators.select import first_per_key, latest_offer
from wattlake.sources.tables import read_table

BANDS = 10
OFFER_KEY = ["duid", "bidtype", "direction", "interval_datetime"]
PRICE_KEY = ["settlementdate", "duid", "bidtype", "direction"]


BAND_VOLUMES = [f"bandavail{i}" for i in range(1, BANDS + 1)]


def offers_in_force(volumes: DataFrame) -> DataFrame:
    """One volume offer per unit, bid type, direction and interval: the latest made.

    Grouping compares a NULL direction as equal.  Exact repeats collapse and
    equal offer stamps go to the smallest archive name, then to the smallest
    volumes.  The same columns decide whatever a job reads, so all jobs keep the
    same offer.
    """
    return latest_offer(volumes.select(*OFFER_KEY, "offerdate", "source_file", "maxavail", *BAND_VOLUMES), OFFER_KEY)


def bids_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    return offers_in_force(read_table(spark, data_dir, "bid_volumes")).select(
        *OFFER_KEY, "offerdate", "maxavail", "bandavail1", "bandavail10")


_OFFER_ORDER = "offerdate DESC, source_file, " + ", ".join(
    f"{c} NULLS FIRST" for c in ["maxavail", *BAND_VOLUMES])
BIDS_IN_FORCE_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY duid, bidtype, direction, interval_datetime
    ORDER BY """ + _OFFER_ORDER + """) AS rn
  FROM bid_volumes)
SELECT duid, bidtype, direction, interval_datetime, offerdate, maxavail, bandavail1, bandavail10
FROM r WHERE rn = 1
"""


def unpivot(df: DataFrame, prefix: str, out_col: str, bands: int = BANDS,
            band_col: str = "band") -> DataFrame:
    """Turn ``<prefix>1 .. <prefix>N`` into one row per band; NULL values are kept."""
    ids = [c for c in df.columns if not (c.startswith(prefix) and c[len(prefix):].isdigit())]
    rows = F.array(*[F.struct(F.lit(i).cast("long").alias(band_col),
                              F.col(f"{prefix}{i}").alias(out_col)) for i in range(1, bands + 1)])
    return df.select(*ids, F.inline(rows))


def unpivot_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    volumes = read_table(spark, data_dir, "bid_volumes").select(
        "duid", "bidtype", "direction", "offerdate", "interval_datetime",
        *[f"bandavail{i}" for i in range(1, BANDS + 1)])
    return unpivot(volumes, "bandavail", "volume")


UNPIVOT_BANDS_SQL = "\nUNION ALL\n".join(
    f"SELECT duid, bidtype, direction, offerdate, interval_datetime, CAST({i} AS BIGINT) AS band, "
    f"bandavail{i} AS volume FROM bid_volumes" for i in range(1, BANDS + 1))


def bid_stack_from(volumes: DataFrame, prices: DataFrame) -> DataFrame:
    """Volume and price per unit, interval and band.

    Volumes are the offers in force; prices the highest version per market
    day.  Each offer takes the price row with the latest market day whose
    04:05 start is at or before the interval (key compared null-safely on
    direction).  The as-of join runs on the wide rows, and both band sets
    are unpivoted together afterwards, so the join carries one row per offer
    instead of one per band.
    """
    vol = offers_in_force(volumes)
    price = first_per_key(
        prices.select(*PRICE_KEY, "versionno", "offerdate", "source_file",
                      *[f"priceband{i}" for i in range(1, BANDS + 1)]),
        PRICE_KEY, [("versionno", False), ("offerdate", False), ("source_file", True)])
    price = price.withColumn("_from", price_from(F.col("settlementdate")))
    joined = asof_join(vol, price.select("duid", "bidtype", "direction", "_from",
                                         *[f"priceband{i}" for i in range(1, BANDS + 1)]),
                       ["duid", "bidtype", "direction"], "interval_datetime", "_from",
                       null_safe=["direction"], bucket_minutes=24 * 60)
    pairs = F.array(*[F.struct(F.lit(i).cast("long").alias("band"),
                               F.col(f"bandavail{i}").alias("volume"),
                               F.col(f"priceband{i}").alias("price"))
                      for i in range(1, BANDS + 1)])
    return joined.select("duid", "bidtype", "direction", "interval_datetime", F.inline(pairs))


def bid_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return bid_stack_from(read_table(spark, data_dir, "bid_volumes"),
                          read_table(spark, data_dir, "bid_prices"))


_BID_STACK_BANDS = "\n    UNION ALL\n    ".join(
    f"SELECT duid, bidtype, direction, interval_datetime, {i}::BIGINT AS band, bandavail{i} AS volume, "
    f"priceband{i} AS price FROM j" for i in range(1, BANDS + 1))
BID_STACK_SQL = """
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (
      PARTITION BY duid, bidtype, direction, interval_datetime
      ORDER BY """ + _OFFER_ORDER + """) AS rn FROM bid_volumes)
    WHERE rn = 1),
p AS (SELECT *, settlementdate + INTERVAL 245 MINUTE AS price_from FROM (
      SELECT *, row_number() OVER (PARTITION BY settlementdate, duid, bidtype, direction
        ORDER BY versionno DESC, offerdate DESC, source_file) AS rn FROM bid_prices) WHERE rn = 1),
j AS (SELECT v.duid, v.bidtype, v.direction, v.interval_datetime,
             v.bandavail1, v.bandavail2, v.bandavail3, v.bandavail4, v.bandavail5,
             v.bandavail6, v.bandavail7, v.bandavail8, v.bandavail9, v.bandavail10,
             p.priceband1, p.priceband2, p.priceband3, p.priceband4, p.priceband5,
             p.priceband6, p.priceband7, p.priceband8, p.priceband9, p.priceband10
      FROM v ASOF LEFT JOIN p
        ON v.duid = p.duid AND v.bidtype = p.bidtype
       AND coalesce(v.direction, '~') = coalesce(p.direction, '~')
       AND v.interval_datetime >= p.price_from)
SELECT * FROM (
    """ + _BID_STACK_BANDS + """)
"""


def market_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval start, month label, market day and daily-price start for price rows."""
    price = read_table(spark, data_dir, "region_price")
    t = F.col("settlementdate")
    return price.select("settlementdate", "regionid", "intervention",
                        interval_start(t).alias("interval_start"), month_label(t).alias("month"),
                        market_day(t).alias("market_day"),
                        price_from(market_day(t)).alias("price_from"))


MARKET_TIME_COLUMNS_SQL = """
SELECT settlementdate, regionid, intervention, settlementdate - INTERVAL 5 MINUTE AS interval_start,
       strftime(settlementdate, '%Y-%m') AS month,
       CAST(settlementdate - INTERVAL 4 HOUR AS DATE) AS market_day,
       CAST(CAST(settlementdate - INTERVAL 4 HOUR AS DATE) AS TIMESTAMP) + INTERVAL 245 MINUTE
         AS price_from
FROM region_price
"""


def unit_summary_clamped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration ranges with the open-ended marker replaced by a bound far date."""
    summary = read_table(spark, data_dir, "unit_summary")
    return summary.select("duid", "start_date", clamp_open_end(F.col("end_date")).alias("end_date"))


CLAMP_OPEN_END_SQL = """
SELECT duid, start_date,
       CASE WHEN end_date = TIMESTAMP '2999-12-31 00:00:00' THEN TIMESTAMP '2100-12-31 00:00:00'
            ELSE end_date END AS end_date
FROM unit_summary
"""


def period_stamps(periods: DataFrame) -> DataFrame:
    """Interval stamps for rows holding a market day and a half-hour period number."""
    return periods.select("duid", "settlementdate", "periodid",
                          period_to_timestamp(F.col("settlementdate"), F.col("periodid"))
                          .alias("stamp"))
