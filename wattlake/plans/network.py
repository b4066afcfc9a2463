"""Jobs on published tables that stack two kinds of record: network constraints and link offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlake.functions.time import as_datetime, floor_to, minutes, period_to_timestamp, ts_lit
from wattlake.operators.running import carry_forward
from wattlake.operators.select import first_per_key
from wattlake.plans.bids import BAND_VOLUMES, BANDS
from wattlake.sources.archives import with_archive_order
from wattlake.sources.tables import read_table

ARCHIVE_ORDER = ["_archive_period", "_archive_chunk"]
BAND_PRICES = [f"priceband{i}" for i in range(1, BANDS + 1)]


def constraint_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each binding constraint of each dispatch run, with its definition in force at that interval.

    The definition follows from the effective dates, not from the version that the
    run recorded, which can lag.  A constraint binds if its marginal value isn't 0.
    """
    table = read_table(spark, data_dir, "network_constraints")
    binding = table.where("record = 'DISPATCHCONSTRAINT' AND marginalvalue <> 0").select(
        "settlementdate", "constraintid", "intervention", "rhs", "marginalvalue")
    # Of a date's versions the highest counts, and of its copies the first published.
    definitions = with_archive_order(table.where("record = 'GENCONDATA'")).select(
        "constraintid", "effectivedate", "versionno", *ARCHIVE_ORDER, "limittype", "genericconstraintweight")
    definitions = first_per_key(definitions, ["constraintid", "effectivedate"], [("versionno", False)])
    return carry_forward(binding, definitions.drop(*ARCHIVE_ORDER), ["constraintid"], "settlementdate", "effectivedate")


_ARCHIVE_SQL = """regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'), '(\\d{6})010000$', 1),
           coalesce(try_cast(regexp_extract(replace(replace(source_file, '%2523', '#'), '%23', '#'),
                                            '#FILE(\\d+)#', 1) AS BIGINT), 1)"""

CONSTRAINT_IN_FORCE_SQL = f"""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY constraintid, effectivedate
    ORDER BY versionno DESC, {_ARCHIVE_SQL},
             limittype NULLS FIRST, genericconstraintweight NULLS FIRST) AS rn
    FROM network_constraints WHERE record = 'GENCONDATA') WHERE rn = 1)
SELECT r.settlementdate, r.constraintid, r.intervention, r.rhs, r.marginalvalue, d.effectivedate, d.versionno,
       d.limittype, d.genericconstraintweight
FROM (SELECT * FROM network_constraints WHERE record = 'DISPATCHCONSTRAINT' AND marginalvalue <> 0) r
ASOF LEFT JOIN d ON r.constraintid = d.constraintid AND r.settlementdate >= d.effectivedate
"""


def link_offers_by_period(spark: SparkSession, data_dir: str, start="2024-07-29 10:10",
                          end="2024-08-02 04:30") -> DataFrame:
    """Every offer of the links for the half hours of a window, volumes beside their prices.

    The start is cut to its half hour; a half hour that begins at the window's end is
    still in.  Both kinds of record are read once and meet in one group per offer.
    """
    first, last = floor_to(ts_lit(as_datetime(start)), 30), ts_lit(as_datetime(end))
    offer = ["settlementdate", "offerdate", "versionno", "participantid", "linkid"]
    day = F.col("settlementdate")
    rows = with_archive_order(read_table(spark, data_dir, "link_bids").where(
        (day >= first - F.make_dt_interval(days=F.lit(2))) & (day <= last)))
    volumes = F.col("record") == "MNSP_PEROFFER"
    rows = rows.where(volumes | (F.col("record") == "MNSP_DAYOFFER")).withColumn("period", F.when(volumes, F.col("periodid")))
    # One row for each half hour of an offer, and one for its prices.
    copies = rows.groupBy(*offer, "record", "period").agg(
        F.min(F.struct(*ARCHIVE_ORDER, *BAND_VOLUMES)).alias("volumes"),
        F.min(F.struct(*ARCHIVE_ORDER, *BAND_PRICES)).alias("prices"))
    prices = F.max(F.when(~volumes, F.col("prices"))).over(Window.partitionBy(*offer))
    stamp = period_to_timestamp(day, F.col("period"))
    return copies.withColumn("prices", prices).where(volumes).withColumn("period_end", stamp).where(
        (F.col("period_end") > first) & (F.col("period_end") - minutes(30) <= last)).select(
        *offer, F.col("period").alias("periodid"), "period_end",
        *[F.col("volumes")[c].alias(c) for c in BAND_VOLUMES], *[F.col("prices")[c].alias(c) for c in BAND_PRICES])


def _first_copy_sql(record: str, key: str, bands: list[str]) -> str:
    return f"""(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {_ARCHIVE_SQL},
    {", ".join(f"{b} NULLS FIRST" for b in bands)}) AS rn FROM link_bids WHERE record = '{record}') WHERE rn = 1)"""


_OFFER = "settlementdate, offerdate, versionno, participantid, linkid"
LINK_OFFERS_BY_PERIOD_SQL = f"""
WITH v AS (SELECT *, date_trunc('day', settlementdate) + INTERVAL 4 HOUR + to_minutes(30 * periodid) AS period_end
           FROM {_first_copy_sql("MNSP_PEROFFER", _OFFER + ", periodid", BAND_VOLUMES)}),
p AS {_first_copy_sql("MNSP_DAYOFFER", _OFFER, BAND_PRICES)}
SELECT {", ".join(f"v.{c}" for c in (_OFFER + ", periodid, period_end").split(", "))},
       {", ".join(f"v.{b}" for b in BAND_VOLUMES)}, {", ".join(f"p.{b}" for b in BAND_PRICES)}
FROM v LEFT JOIN p USING ({_OFFER})
WHERE period_end > TIMESTAMP '2024-07-29 10:00:00' AND period_end - INTERVAL 30 MINUTE <= TIMESTAMP '2024-08-02 04:30:00'
"""
