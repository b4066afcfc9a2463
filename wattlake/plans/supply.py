"""Supply curves: the energy on offer in a region at each price, and at that price or below."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.operators.asof import asof_join
from wattlake.operators.running import running_total
from wattlake.operators.select import first_per_key
from wattlake.plans.bids import BAND_VOLUMES, BANDS
from wattlake.session import shuffle_partitions
from wattlake.sources.tables import read_table

BAND_PRICES = [f"priceband{i}" for i in range(1, BANDS + 1)]
BLOCK_WIDTH = 100.0     # $/MWh whose volumes are summed up in one go


def regional_supply_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and cumulative volume per region, interval and price of the generators' energy offers.

    The latest volume offer counts, priced by the highest version of the market
    day's prices.  Bands without a price, and units without a region, are left out.
    """
    energy = "bidtype = 'ENERGY' AND direction = 'GEN'"
    volumes = first_per_key(
        read_table(spark, data_dir, "bid_volumes").where(energy).select(
            "duid", "interval_datetime", "offerdate", "source_file", *BAND_VOLUMES, "settlementdate"),
        ["duid", "interval_datetime"], [("offerdate", False), ("source_file", True)])
    prices = first_per_key(
        read_table(spark, data_dir, "bid_prices").where(energy).select(
            "duid", "settlementdate", "versionno", "offerdate", "source_file", *BAND_PRICES),
        ["duid", "settlementdate"], [("versionno", False), ("offerdate", False), ("source_file", True)])
    units = read_table(spark, data_dir, "unit_summary").select("duid", "start_date", "source_file", "regionid")
    offers = volumes.select("duid", "interval_datetime", "settlementdate", *BAND_VOLUMES).join(
        prices.select("duid", "settlementdate", *BAND_PRICES), ["duid", "settlementdate"])
    regions = first_per_key(units, ["duid", "start_date"], [("source_file", True)]).drop("source_file")
    offers = asof_join(offers, regions, ["duid"], "interval_datetime", "start_date")
    bands = F.array(*[F.struct(F.col(p).alias("price"), F.col(v).alias("volume"))
                      for p, v in zip(BAND_PRICES, BAND_VOLUMES)])
    # Bands hardly share a price within one task's offers, so they are summed up only where a curve's bands are
    # together.  The count is fixed: sums, order and totals all happen in these partitions, which merged ones would fill.
    steps = offers.where("regionid IS NOT NULL").select("regionid", "interval_datetime", F.inline(bands)).where(
        "price IS NOT NULL AND volume IS NOT NULL").repartition(
        shuffle_partitions(spark), "regionid", "interval_datetime")
    curve = steps.groupBy("regionid", "interval_datetime", "price").agg(F.sum("volume").alias("volume")).where("volume > 0")
    return running_total(curve, ["regionid", "interval_datetime"], "price", "volume", "cumulative",
                         F.floor(F.col("price") / BLOCK_WIDTH))


_STACKED = " UNION ALL ".join(
    f"SELECT regionid, interval_datetime, priceband{i} AS price, bandavail{i} AS volume FROM o" for i in range(1, BANDS + 1))
REGIONAL_SUPPLY_CURVE_SQL = f"""
WITH v AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid, interval_datetime
      ORDER BY offerdate DESC, source_file, {", ".join(f"{b} NULLS FIRST" for b in BAND_VOLUMES)}) AS rn
      FROM bid_volumes WHERE bidtype = 'ENERGY' AND direction = 'GEN') WHERE rn = 1),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid, settlementdate
      ORDER BY versionno DESC, offerdate DESC, source_file, {", ".join(f"{b} NULLS FIRST" for b in BAND_PRICES)}) AS rn
      FROM bid_prices WHERE bidtype = 'ENERGY' AND direction = 'GEN') WHERE rn = 1),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY duid, start_date
      ORDER BY source_file, regionid NULLS FIRST) AS rn FROM unit_summary) WHERE rn = 1),
r AS (SELECT v.*, u.regionid FROM v ASOF JOIN u ON v.duid = u.duid AND v.interval_datetime >= u.start_date),
o AS (SELECT r.*, {", ".join(f"p.{b}" for b in BAND_PRICES)} FROM r JOIN p USING (duid, settlementdate)),
c AS (SELECT regionid, interval_datetime, price, sum(volume) AS volume FROM ({_STACKED})
      WHERE price IS NOT NULL AND regionid IS NOT NULL GROUP BY ALL HAVING sum(volume) > 0)
SELECT *, sum(volume) OVER (PARTITION BY regionid, interval_datetime ORDER BY price) AS cumulative FROM c
"""
