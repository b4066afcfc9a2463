"""Keep one row per key by an explicit order: dedup, highest version, preferred run.

All of these are one aggregate: ``groupBy(key).agg(min(struct(order...,
payload...)))``.  Spark sorts the rows for it.  A task that reads a file sorts all
that it reads, and compressed files hold many times their size in rows, so rows are
dealt out by key first and sorted once, in partitions of a size that adaptive
execution bounds.  No group is ever buffered whole.  Putting every payload column
after the order columns makes the pick deterministic: exact repeats collapse and
remaining ties go to the smallest row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlake.functions.time import epoch_micros
from wattlake.sources.archives import with_archive_order

Order = Sequence[tuple[str, bool]]   # (column, ascending)


def _sortable(df: DataFrame, name: str, ascending: bool) -> list[Column]:
    """Struct fields that order a column, NULLs last in either direction."""
    c = F.col(name)
    typ = df.schema[name].dataType
    if ascending:
        value = c
    elif isinstance(typ, (T.TimestampNTZType, T.TimestampType)):
        value = -epoch_micros(c)
    elif isinstance(typ, T.DateType):
        value = -F.datediff(c, F.lit("1970-01-01").cast("date"))
    elif isinstance(typ, T.BooleanType):
        value = ~c
    elif isinstance(typ, T.NumericType):
        value = -c
    else:
        raise TypeError(f"descending order on {typ.simpleString()} column {name!r} is not supported")
    return [c.isNull(), value]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Order,
                  null_safe: bool = True, few_keys: bool = False) -> DataFrame:
    """One row per key: the first by ``order``, then by every other column.

    Grouping treats NULL keys as equal, which is the null-safe behaviour the
    market tables need for the optional ``direction`` column.  With ``few_keys``,
    for keys that hold a large share of the rows, each task reduces the rows that
    it reads before they are brought together.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    fields = []
    for i, (name, asc) in enumerate(order):
        flag, value = _sortable(df, name, asc)
        fields += [flag.alias(f"_o{i}n"), value.alias(f"_o{i}v")]
    fields += [F.col(c).alias(c) for c in payload]
    dealt = df if few_keys else df.repartition(*keys)
    picked = dealt.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_pick"))
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in payload])


def dedup_by_archive(df: DataFrame, keys: Sequence[str], source_col: str = "source_file") -> DataFrame:
    """Remove republished rows: keep each key's row from the earliest archive.

    Earliest means smallest archive period, then smallest chunk, as read from
    the archive name; remaining ties go to the smallest archive name.
    """
    ordered = with_archive_order(df, source_col)
    out = first_per_key(ordered, keys, [("_archive_period", True), ("_archive_chunk", True),
                                        (source_col, True)])
    return out.drop("_archive_period", "_archive_chunk").select(*df.columns)


def highest_version(df: DataFrame, keys: Sequence[str], version_col: str = "versionno",
                    tie_break: Order = (("source_file", True),)) -> DataFrame:
    """Keep the row with the largest numeric version per key (10 beats 9)."""
    out = first_per_key(df, keys, [(version_col, False), *tie_break])
    return out.select(*df.columns)


def prefer_intervention(df: DataFrame, keys: Sequence[str] = ("settlementdate", "regionid"),
                        run_col: str = "intervention") -> DataFrame:
    """One row per key: the intervention run where there is one, else the normal run."""
    out = first_per_key(df, keys, [(run_col, False)])
    return out.select(*df.columns)


def latest_offer(df: DataFrame, keys: Sequence[str], offer_col: str = "offerdate",
                 source_col: str = "source_file") -> DataFrame:
    """The offer in force per key: latest offer stamp, then the smallest archive name."""
    out = first_per_key(df, keys, [(offer_col, False), (source_col, True)])
    return out.select(*df.columns)
