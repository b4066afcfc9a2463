"""As-of joins: attach to each left row the right row in force at its time.

Spark has no public as-of join, so it is written as a range join:

1. The right side is reduced to one row per (key, time) and each row gets the
   time range it covers, from its own time to the next row's time (backward)
   or from the previous row's time to its own (forward).  That is a window
   over the right side only, which is the small or dimension side.
2. The ranges are equi-joined to the left rows on the key, as a plain left
   join with a range condition.

The caller picks one of two forms by the kind of right side:

- Effective-dated records have few rows per key.  Without a bucket width their
  ranges come from one window per key, so Spark knows the size of the range
  table when it plans.  Below its broadcast threshold the left side is joined
  where it lies; above it both sides are shuffled by key and skewed partitions
  are split.
- A dense series, or a join with no key, needs ``bucket_minutes``.  Each range
  is then exploded into the time buckets it overlaps, and the bucket joins as a
  second equality key.  A left row meets only the ranges of its own bucket, and
  a key with many left rows is spread over many join partitions by time.

Ranges of one key do not overlap, so each left row matches at most once and
is kept exactly once.  Right fields come from that one row even when NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlake.functions.time import MICROS_PER_MINUTE, bucket_of
from wattlake.operators.select import Order, first_per_key


def asof_join(left: DataFrame, right: DataFrame, on: Sequence[str] | Sequence[tuple[str, str]],
              left_time: str, right_time: str, *, direction: str = "backward",
              right_cols: Sequence[str] | None = None, right_time_as: str | None = None,
              null_safe: Sequence[str] = (), right_order: Order = (),
              bucket_minutes: int | None = None, bounds: tuple | None = None,
              small_right: bool = False) -> DataFrame:
    """Left as-of join.

    ``on`` lists key columns, either shared names or (left, right) pairs.
    ``direction="backward"`` takes the latest right time <= left time;
    ``"forward"`` takes the earliest right time >= left time.  Equal times
    match in both directions.  ``right_order`` breaks ties among right rows
    with the same key and time (then every column decides).  ``small_right`` says
    that the right side is a small summary of a large input, whose size Spark would
    overrate; it is broadcast, and the left side stays where it lies.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    pairs = [(k, k) if isinstance(k, str) else tuple(k) for k in on]
    right_keys = [r for _, r in pairs]
    if right_cols is None:
        right_cols = [c for c in right.columns if c not in right_keys and c != right_time]
    clash = set(right_cols) & set(left.columns)
    if clash:
        raise ValueError(f"right columns clash with left columns: {sorted(clash)}")

    rk = {r: f"_rk{i}" for i, r in enumerate(right_keys)}
    r = right.select(*[F.col(c).alias(rk[c]) for c in right_keys],
                     F.col(right_time).alias("_rt"), *[F.col(c) for c in right_cols])
    order_names = {right_time: "_rt", **rk}
    r_order = [(order_names.get(c, c), asc) for c, asc in right_order]
    r = first_per_key(r, [*rk.values(), "_rt"], r_order).where(F.col("_rt").isNotNull())

    if bucket_minutes:
        r = validity_ranges(r, list(rk.values()), direction)
    else:
        per_key = Window.partitionBy(*rk.values()).orderBy("_rt")
        r = r.select("*", F.col("_rt").alias("_from"), F.lead("_rt").over(per_key).alias("_to")) \
            if direction == "backward" else \
            r.select("*", F.lag("_rt").over(per_key).alias("_from"), F.col("_rt").alias("_to"))

    lt = F.col(left_time)
    cond = None
    for lk, rkey in pairs:
        rc = F.col(rk[rkey])
        c = F.col(lk).eqNullSafe(rc) if (lk in null_safe or rkey in null_safe) else (F.col(lk) == rc)
        cond = c if cond is None else cond & c

    lft = left
    if bucket_minutes:
        width = int(bucket_minutes * MICROS_PER_MINUTE)
        if bounds is None:
            row = left.agg(F.min(lt).alias("lo"), F.max(lt).alias("hi")).first()
            bounds = (row["lo"], row["hi"])
        lo_b, hi_b = _bucket_bounds(left.sparkSession, bounds, width)
        one = F.make_dt_interval(secs=F.lit(0.000001))
        if direction == "backward":
            b_lo = bucket_of(F.col("_from"), width)
            b_hi = F.when(F.col("_to").isNull(), F.lit(hi_b)).otherwise(
                bucket_of(F.col("_to") - one, width))
        else:
            b_lo = F.when(F.col("_from").isNull(), F.lit(lo_b)).otherwise(
                bucket_of(F.col("_from") + one, width))
            b_hi = bucket_of(F.col("_to"), width)
        b_lo = F.greatest(b_lo, F.lit(lo_b))
        b_hi = F.least(b_hi, F.lit(hi_b))
        r = r.withColumn("_b", F.explode(F.when(b_hi >= b_lo, F.sequence(b_lo, b_hi))
                                         .otherwise(F.array().cast("array<long>"))))
        lft = left.withColumn("_lb", bucket_of(lt, width))
        bucket_cond = F.col("_lb") == F.col("_b")
        cond = bucket_cond if cond is None else cond & bucket_cond

    if direction == "backward":
        tcond = (lt >= F.col("_from")) & (F.col("_to").isNull() | (lt < F.col("_to")))
    else:
        tcond = (F.col("_from").isNull() | (lt > F.col("_from"))) & (lt <= F.col("_to"))
    cond = tcond if cond is None else cond & tcond

    joined = lft.join(F.broadcast(r) if small_right else r, cond, "left")
    out = [F.col(c) for c in left.columns]
    if right_time_as:
        out.append(F.col("_rt").alias(right_time_as))
    out += [F.col(c) for c in right_cols]
    return joined.select(*out)


RANGE_BLOCK_MINUTES = 24 * 60


def validity_ranges(r: DataFrame, keys: Sequence[str], direction: str,
                    block_minutes: int = RANGE_BLOCK_MINUTES) -> DataFrame:
    """Give each right row (one per key and ``_rt``) the range ``[_from, _to]`` it covers.

    Neighbours are found with a window per (key, time block) rather than per
    key, so a key with a long, dense series (or a join with no key at all) is
    spread over many tasks.  A block's first or last row takes its missing
    neighbour from a per-block summary (one row per key and block), whose own
    window is small.
    """
    r = r.withColumn("_blk", bucket_of(F.col("_rt"), block_minutes * MICROS_PER_MINUTE))
    inner = Window.partitionBy(*keys, "_blk").orderBy("_rt")
    across = Window.partitionBy(*keys).orderBy("_blk")
    blocks = r.groupBy(*keys, "_blk").agg(F.min("_rt").alias("_bmin"), F.max("_rt").alias("_bmax"))
    if direction == "backward":
        blocks = blocks.select(*keys, "_blk", F.lead("_bmin").over(across).alias("_edge"))
        r = r.withColumn("_from", F.col("_rt")).withColumn("_to", F.lead("_rt").over(inner))
        edge = "_to"
    else:
        blocks = blocks.select(*keys, "_blk", F.lag("_bmax").over(across).alias("_edge"))
        r = r.withColumn("_from", F.lag("_rt").over(inner)).withColumn("_to", F.col("_rt"))
        edge = "_from"
    on = F.col("_blk") == F.col("_b_blk")
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_b{k}"))
    renamed = blocks.select(*[F.col(k).alias(f"_b{k}") for k in keys],
                            F.col("_blk").alias("_b_blk"), "_edge")
    joined = r.join(renamed, on, "left")
    return joined.withColumn(edge, F.coalesce(F.col(edge), F.col("_edge"))).select(
        *r.columns).drop("_blk")


def _bucket_bounds(spark, bounds, width: int) -> tuple[int, int]:
    """Bucket indexes of the left side's first and last stamp (naive datetimes)."""
    lo, hi = bounds
    if lo is None or hi is None:
        return 0, -1
    epoch = dt.datetime(1970, 1, 1)
    micros = dt.timedelta(microseconds=1)
    return (lo - epoch) // micros // width, (hi - epoch) // micros // width
