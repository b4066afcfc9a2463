"""Equi joins between results, with the naming rules analysts chain results by.

Keys are compared null-safely, so a NULL key on one side matches a NULL key
on the other.  A key that has the same name on both sides appears once (for a
right join its values come from the right).  Other columns present on both
sides get the suffixes ``_x`` (left) and ``_y`` (right).  Only inner, left and
right joins are offered.  The join strategy is left to adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = ("inner", "left", "right")


def join_equi(left: DataFrame, right: DataFrame, left_on: Sequence[str],
              right_on: Sequence[str], how: str = "inner",
              suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Join on paired key lists; see the module notes for names and NULL keys."""
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}, not {how!r}")
    left_on, right_on = list(left_on), list(right_on)
    if len(left_on) != len(right_on) or not left_on:
        raise ValueError("left_on and right_on must be non-empty lists of equal length")
    shared_keys = {lk for lk, rk in zip(left_on, right_on) if lk == rk}
    clash = (set(left.columns) & set(right.columns)) - shared_keys
    lcols = {c: (c + suffixes[0] if c in clash else c) for c in left.columns}
    rcols = {c: (c + suffixes[1] if c in clash else c) for c in right.columns}
    la = left.select(*[F.col(c).alias(f"_l{i}") for i, c in enumerate(left.columns)])
    ra = right.select(*[F.col(c).alias(f"_r{i}") for i, c in enumerate(right.columns)])
    lpos = {c: i for i, c in enumerate(left.columns)}
    rpos = {c: i for i, c in enumerate(right.columns)}
    cond = None
    for lk, rk in zip(left_on, right_on):
        c = F.col(f"_l{lpos[lk]}").eqNullSafe(F.col(f"_r{rpos[rk]}"))
        cond = c if cond is None else cond & c
    joined = la.join(ra, cond, how)
    out = []
    for c in left.columns:
        value = F.col(f"_l{lpos[c]}")
        if c in shared_keys and how == "right":
            value = F.col(f"_r{rpos[c]}")
        out.append(value.alias(lcols[c]))
    out += [F.col(f"_r{rpos[c]}").alias(rcols[c]) for c in right.columns if c not in shared_keys]
    return joined.select(*out)
