"""The table catalogue: what each market table holds and how a window reads it.

Each spec names the table's time column, primary key, archive-scope rule and
declared schema.  The scope rule says which monthly archives a window read
must open:

* ``range`` - interval tables: archives overlapping [s - 1 day, e]
* ``all``   - effective-dated tables: every archive from 2015 up to e
* ``end``   - validity-range tables: archives overlapping [e - 1 day, e]
* ``none``  - lookups with no archives

Tables are stored as Parquet, one dataset per table under a data folder.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str                   # dataset name in the store
    report: str                 # table name as written in archive names
    time_col: str | None
    key: tuple[str, ...]
    scope: str                  # range | all | end | none
    window: str                 # interval | market_day | period | effective | validity | none
    schema: T.StructType
    carry_group: tuple[str, ...] = field(default=())
    look_back: bool = True
    dedup: bool = True          # effective and validity reads keep one row per key
    finish_dedup: bool = False  # interval, market-day and period reads also keep one per key


def _schema(ts=(), text=(), ints=(), dbl=()) -> T.StructType:
    fields = []
    for names, typ in ((ts, T.TimestampNTZType()), (text, T.StringType()),
                       (ints, T.LongType()), (dbl, T.DoubleType())):
        fields += [T.StructField(n, typ, True) for n in names]
    return T.StructType(fields)


def _ordered(schema: T.StructType, order: list[str]) -> T.StructType:
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[n] for n in order])


_BANDS = [f"bandavail{i}" for i in range(1, 11)]
_PRICES = [f"priceband{i}" for i in range(1, 11)]

REGION_PRICE = TableSpec(
    "region_price", "DISPATCHPRICE", "settlementdate",
    ("settlementdate", "regionid", "intervention"), "range", "interval",
    _ordered(_schema(ts=["settlementdate"], text=["regionid", "price_status", "source_file"],
                     ints=["intervention"],
                     dbl=["rrp", "raise6secrrp", "lower6secrrp", "raiseregrrp", "lowerregrrp",
                          "raise1secrrp"]),
             ["settlementdate", "regionid", "intervention", "rrp", "raise6secrrp", "lower6secrrp",
              "raiseregrrp", "lowerregrrp", "raise1secrrp", "price_status", "source_file"]))

REGION_SUMMARY = TableSpec(
    "region_summary", "DISPATCHREGIONSUM", "settlementdate",
    ("settlementdate", "regionid", "dispatchinterval", "intervention"), "range", "interval",
    _ordered(_schema(ts=["settlementdate"], text=["regionid", "source_file"],
                     ints=["dispatchinterval", "intervention"],
                     dbl=["totaldemand", "availablegeneration", "netinterchange", "demandforecast"]),
             ["settlementdate", "regionid", "dispatchinterval", "intervention", "totaldemand",
              "availablegeneration", "netinterchange", "demandforecast", "source_file"]))

INTERCONNECTOR_FLOW = TableSpec(
    "interconnector_flow", "DISPATCHINTERCONNECTORRES", "settlementdate",
    ("settlementdate", "interconnectorid", "intervention"), "range", "interval",
    _ordered(_schema(ts=["settlementdate"], text=["interconnectorid", "source_file"],
                     ints=["intervention"], dbl=["mwflow", "meteredmwflow", "mwlosses"]),
             ["settlementdate", "interconnectorid", "intervention", "mwflow", "meteredmwflow",
              "mwlosses", "source_file"]))

UNIT_SCADA = TableSpec(
    "unit_scada", "DISPATCH_UNIT_SCADA", "settlementdate", ("settlementdate", "duid"),
    "range", "interval",
    _ordered(_schema(ts=["settlementdate"], text=["duid", "source_file"], dbl=["scadavalue"]),
             ["settlementdate", "duid", "scadavalue", "source_file"]))

DISPATCH_LOAD = TableSpec(
    "dispatch_load", "DISPATCHLOAD", "settlementdate", ("settlementdate", "duid", "intervention"),
    "range", "interval",
    _ordered(_schema(ts=["settlementdate"], text=["duid", "source_file"],
                     ints=["intervention", "dispatchmode", "agcstatus", "semidispatchcap"],
                     dbl=["initialmw", "totalcleared", "rampuprate", "rampdownrate",
                          "availability", "raisereg", "lowerreg"]),
             ["settlementdate", "duid", "intervention", "dispatchmode", "agcstatus", "initialmw",
              "totalcleared", "rampuprate", "rampdownrate", "availability", "raisereg",
              "lowerreg", "semidispatchcap", "source_file"]))

BID_VOLUMES = TableSpec(
    "bid_volumes", "BIDPEROFFER_D", "interval_datetime",
    ("settlementdate", "duid", "bidtype", "direction", "offerdate", "interval_datetime"),
    "range", "interval",
    _ordered(_schema(ts=["settlementdate", "offerdate", "interval_datetime"],
                     text=["duid", "bidtype", "direction", "source_file"],
                     dbl=["maxavail", *_BANDS, "enablementmin", "enablementmax",
                          "lowbreakpoint", "highbreakpoint"]),
             ["settlementdate", "duid", "bidtype", "direction", "offerdate", "interval_datetime",
              "maxavail", *_BANDS, "enablementmin", "enablementmax", "lowbreakpoint",
              "highbreakpoint", "source_file"]))

BID_PRICES = TableSpec(
    "bid_prices", "BIDDAYOFFER_D", "settlementdate",
    ("settlementdate", "duid", "bidtype", "direction"), "range", "market_day",
    _ordered(_schema(ts=["settlementdate", "offerdate"],
                     text=["duid", "bidtype", "direction", "rebidexplanation", "source_file"],
                     ints=["versionno"], dbl=[*_PRICES, "minimumload"]),
             ["settlementdate", "duid", "bidtype", "direction", "offerdate", "versionno",
              *_PRICES, "minimumload", "rebidexplanation", "source_file"]))

UNIT_DETAIL = TableSpec(
    "unit_detail", "DUDETAIL", "effectivedate", ("duid", "effectivedate", "versionno"),
    "all", "effective",
    _ordered(_schema(ts=["effectivedate", "lastchanged"],
                     text=["duid", "dispatchtype", "connectionpointid", "agccapability",
                           "starttype", "normallyonflag", "source_file"],
                     ints=["versionno"], dbl=["registeredcapacity", "maxcapacity"]),
             ["duid", "effectivedate", "versionno", "registeredcapacity", "maxcapacity",
              "dispatchtype", "connectionpointid", "agccapability", "starttype",
              "normallyonflag", "lastchanged", "source_file"]),
    carry_group=("duid",))

UNIT_SUMMARY = TableSpec(
    "unit_summary", "DUDETAILSUMMARY", "start_date", ("duid", "start_date", "end_date"),
    "end", "validity",
    _ordered(_schema(ts=["start_date", "end_date", "lastchanged"],
                     text=["duid", "dispatchtype", "connectionpointid", "regionid", "stationid",
                           "participantid", "starttype", "schedule_type", "source_file"],
                     dbl=["transmissionlossfactor", "distributionlossfactor"]),
             ["duid", "start_date", "end_date", "dispatchtype", "connectionpointid", "regionid",
              "stationid", "participantid", "starttype", "schedule_type",
              "transmissionlossfactor", "distributionlossfactor", "lastchanged", "source_file"]),
    carry_group=("duid",))

TELEMETRY_4S = TableSpec(
    "telemetry_4s", "FCAS_4_SECOND", "timestamp",
    ("timestamp", "elementnumber", "variablenumber"), "range", "interval",
    _ordered(_schema(ts=["timestamp"], ints=["elementnumber", "variablenumber", "valuequality"],
                     dbl=["value"]),
             ["timestamp", "elementnumber", "variablenumber", "value", "valuequality"]),
    look_back=False)

TELEMETRY_ELEMENTS = TableSpec(
    "telemetry_elements", "ELEMENTS_FCAS_4_SECOND", None, ("elementnumber",), "none", "none",
    _ordered(_schema(text=["emsname", "elementtype", "mmsdescriptor"], ints=["elementnumber"]),
             ["elementnumber", "emsname", "elementtype", "mmsdescriptor"]))

_REGISTRY_COLS = ["duid", "participant", "station_name", "region", "dispatch_type", "category",
                  "classification", "fuel_source_primary", "fuel_source_descriptor",
                  "technology_type_primary", "technology_type_descriptor", "aggregation",
                  "reg_cap_mw", "max_cap_mw"]
UNIT_REGISTRY = TableSpec(
    "unit_registry", "GENERATORS_AND_SCHEDULED_LOADS", None, ("duid",), "none", "none",
    _schema(text=_REGISTRY_COLS))

# The other market tables, declared for ingest and window reads.  Names are
# the published column names, lower-cased.
_SERVICES = [f"{d}{s}" for d in ("raise", "lower") for s in ("1sec", "6sec", "60sec", "5min", "reg")]
_REGION_SUM = ["totaldemand", "availablegeneration", "availableload", "demandforecast",
               "dispatchablegeneration", "dispatchableload", "netinterchange",
               "excessgeneration", *[f"{v}localdispatch" for v in _SERVICES], "initialsupply",
               "clearedsupply", "totalintermittentgeneration", "demand_and_nonschedgen", "uigf"]
_UNIT_SOLUTION = ["initialmw", "totalcleared", "rampdownrate", "rampuprate", "availability",
                  *_SERVICES]
_SD = "settlementdate"
_ED = "effectivedate"


def _table(name, report, time_col, key, scope, window, ts=(), text=(), ints=(), dbl=(),
           **options) -> TableSpec:
    return TableSpec(name, report, time_col, tuple(key), scope, window,
                     _schema(ts=ts, text=[*text, "source_file"], ints=ints, dbl=dbl), **options)


MORE_TABLES = [
    _table("dispatch_constraint", "DISPATCHCONSTRAINT", _SD,
           [_SD, "constraintid", "intervention", "genconid_effectivedate", "genconid_versionno"],
           "range", "interval", ts=[_SD, "lastchanged", "genconid_effectivedate"],
           text=["constraintid"],
           ints=["runno", "intervention", "genconid_versionno", "dispatchinterval"],
           dbl=["rhs", "lhs", "marginalvalue", "violationdegree"]),
    _table("trading_price", "TRADINGPRICE", _SD, [_SD, "regionid"], "range", "interval",
           ts=[_SD], text=["regionid", "price_status"],
           dbl=["rrp", *[f"{v}rrp" for v in _SERVICES]]),
    _table("trading_load", "TRADINGLOAD", _SD, [_SD, "duid"], "range", "interval",
           ts=[_SD], text=["duid"], ints=["semidispatchcap"], dbl=_UNIT_SOLUTION),
    _table("trading_region_summary", "TRADINGREGIONSUM", _SD, [_SD, "regionid"], "range",
           "interval", ts=[_SD], text=["regionid"], dbl=_REGION_SUM),
    _table("trading_interconnector", "TRADINGINTERCONNECT", _SD, [_SD, "interconnectorid"],
           "range", "interval", ts=[_SD], text=["interconnectorid"],
           dbl=["mwflow", "meteredmwflow", "mwlosses"]),
    _table("rooftop_pv_actual", "ROOFTOP_PV_ACTUAL", "interval_datetime",
           ["interval_datetime", "regionid", "type"], "range", "interval",
           ts=["interval_datetime", "lastchanged"], text=["regionid", "type"],
           dbl=["power", "qi"], finish_dedup=True),
    _table("mnsp_day_offer", "MNSP_DAYOFFER", _SD,
           [_SD, "offerdate", "versionno", "participantid", "linkid"], "range", "market_day",
           ts=[_SD, "offerdate"], text=["participantid", "linkid"], ints=["versionno"],
           dbl=_PRICES, carry_group=("linkid",), finish_dedup=True),
    _table("mnsp_period_offer", "MNSP_PEROFFER", _SD,
           [_SD, "offerdate", "versionno", "participantid", "linkid", "periodid"], "range",
           "period", ts=[_SD, "offerdate"], text=["participantid", "linkid"],
           ints=["versionno", "periodid"], dbl=_BANDS, carry_group=("linkid",),
           finish_dedup=True),
    _table("daily_region_summary", "DAILY_REGION_SUMMARY", _SD, [_SD, "regionid", "intervention"],
           "range", "interval", ts=[_SD], text=["regionid"],
           ints=["runno", "intervention", "apcflag", "marketsuspendedflag"],
           dbl=["rrp", "eep", "rop", "totaldemand", "demandforecast", "dispatchablegeneration",
                "dispatchableload", "netinterchange"]),
    _table("next_day_dispatch_load", "NEXT_DAY_DISPATCHLOAD", _SD, [_SD, "duid", "intervention"],
           "range", "interval", ts=[_SD], text=["duid"],
           ints=["intervention", "dispatchmode", "agcstatus", "semidispatchcap"],
           dbl=_UNIT_SOLUTION),
    _table("intermittent_gen_scada", "INTERMITTENT_GEN_SCADA", "run_datetime",
           ["run_datetime", "duid", "scada_type"], "range", "interval", ts=["run_datetime"],
           text=["duid", "scada_type", "scada_quality"], dbl=["scada_value"]),
    _table("participant", "PARTICIPANT", "lastchanged", ["participantid", "lastchanged"], "all",
           "effective", ts=["lastchanged"], text=["participantid", "participantclassid", "name"],
           carry_group=("participantid",)),
    _table("generic_constraint", "GENCONDATA", _ED, ["genconid", _ED, "versionno"], "all",
           "effective", ts=[_ED, "lastchanged"],
           text=["genconid", "constrainttype", "description", "limittype", "reason"],
           ints=["versionno", "dispatch", "predispatch", "stpasa", "mtpasa"],
           dbl=["constraintvalue", "genericconstraintweight"], carry_group=("genconid",)),
    _table("constraint_region_factor", "SPDREGIONCONSTRAINT", _ED,
           ["genconid", "regionid", "bidtype", _ED, "versionno"], "all", "effective",
           ts=[_ED, "lastchanged"], text=["regionid", "genconid", "bidtype"],
           ints=["versionno"], dbl=["factor"], carry_group=("genconid",), dedup=False),
    _table("constraint_connection_point_factor", "SPDCONNECTIONPOINTCONSTRAINT", _ED,
           ["genconid", "connectionpointid", "bidtype", _ED, "versionno"], "all", "effective",
           ts=[_ED, "lastchanged"], text=["connectionpointid", "genconid", "bidtype"],
           ints=["versionno"], dbl=["factor"], carry_group=("genconid",)),
    _table("constraint_interconnector_factor", "SPDINTERCONNECTORCONSTRAINT", _ED,
           ["genconid", "interconnectorid", _ED, "versionno"], "all", "effective",
           ts=[_ED, "lastchanged"], text=["interconnectorid", "genconid"], ints=["versionno"],
           dbl=["factor"], carry_group=("genconid",)),
    _table("interconnector", "INTERCONNECTOR", "lastchanged", ["interconnectorid"], "all",
           "effective", ts=["lastchanged"], text=["interconnectorid", "regionfrom", "regionto"],
           carry_group=("interconnectorid",)),
    _table("interconnector_constraint", "INTERCONNECTORCONSTRAINT", _ED,
           ["interconnectorid", _ED, "versionno"], "all", "effective", ts=[_ED],
           text=["interconnectorid", "ictype"], ints=["versionno"],
           dbl=["fromregionlossshare", "lossconstant", "lossflowcoefficient"],
           carry_group=("interconnectorid",)),
    _table("mnsp_interconnector", "MNSP_INTERCONNECTOR", _ED, ["linkid", _ED, "versionno"], "all",
           "effective", ts=[_ED], text=["interconnectorid", "linkid", "fromregion", "toregion"],
           ints=["versionno"], dbl=["maxcapacity", "from_region_tlf", "to_region_tlf", "lhsfactor"],
           carry_group=("interconnectorid",)),
    _table("loss_model", "LOSSMODEL", _ED, ["interconnectorid", "losssegment", _ED, "versionno"],
           "all", "effective", ts=[_ED], text=["interconnectorid"],
           ints=["versionno", "losssegment"], dbl=["mwbreakpoint"],
           carry_group=("interconnectorid",)),
    _table("loss_factor_model", "LOSSFACTORMODEL", _ED,
           ["interconnectorid", "regionid", _ED, "versionno"], "all", "effective", ts=[_ED],
           text=["interconnectorid", "regionid"], ints=["versionno"], dbl=["demandcoefficient"],
           carry_group=("interconnectorid",)),
    _table("market_price_thresholds", "MARKET_PRICE_THRESHOLDS", _ED, [_ED, "versionno"], "all",
           "effective", ts=[_ED], ints=["versionno"], dbl=["voll", "marketpricefloor"]),
]

TELEMETRY_VARIABLES = TableSpec(
    "telemetry_variables", "VARIABLES_FCAS_4_SECOND", None, ("variablenumber", "variabletype"),
    "none", "none", _schema(text=["variabletype"], ints=["variablenumber"]))

CATALOGUE: dict[str, TableSpec] = {s.name: s for s in (
    REGION_PRICE, REGION_SUMMARY, INTERCONNECTOR_FLOW, UNIT_SCADA, DISPATCH_LOAD, BID_VOLUMES,
    BID_PRICES, UNIT_DETAIL, UNIT_SUMMARY, TELEMETRY_4S, TELEMETRY_ELEMENTS, UNIT_REGISTRY,
    *MORE_TABLES, TELEMETRY_VARIABLES)}

# Every column that is part of some table's primary key.
ALL_KEY_COLUMNS = frozenset(c for s in CATALOGUE.values() for c in s.key)


def spec(name: str) -> TableSpec:
    try:
        return CATALOGUE[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known tables: {sorted(CATALOGUE)}") from None


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table.  Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
