"""Type inference for text columns: timestamp, else number, else text.

All columns are tested in one aggregate pass: for each column, whether every
non-NULL value parses as a published stamp, and whether every non-NULL value
is a plain decimal number.  Only that one summary row reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlake.functions.text import strip
from wattlake.functions.time import parse_stamp

# A plain decimal number: optional sign, digits with an optional fraction, an
# optional exponent.  Words such as NaN or Infinity and suffixes such as 1d
# are not numbers here, although a cast would accept them.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def infer_types(df: DataFrame, columns=None) -> dict[str, str]:
    """Map each column to 'timestamp', 'double' or 'string'.

    White space around values is ignored; an empty value is text.  All-NULL columns stay 'string'.
    """
    columns = list(columns or df.columns)
    checks = []
    for i, c in enumerate(columns):
        v = strip(F.col(c).cast("string"))
        present = v.isNotNull()
        checks += [
            F.count(F.when(present, 1)).alias(f"n{i}"),
            F.bool_and(~present | parse_stamp(v).isNotNull()).alias(f"t{i}"),
            F.bool_and(~present | v.rlike(NUMBER_PATTERN)).alias(f"d{i}"),
        ]
    row = df.agg(*checks).first()
    out = {}
    for i, c in enumerate(columns):
        if not row[f"n{i}"]:
            out[c] = "string"
        elif row[f"t{i}"]:
            out[c] = "timestamp"
        elif row[f"d{i}"]:
            out[c] = "double"
        else:
            out[c] = "string"
    return out


def apply_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast text columns to their inferred types in one projection."""
    cols = []
    for c in df.columns:
        t = types.get(c, "string")
        v = strip(F.col(c))
        if t == "timestamp":
            cols.append(parse_stamp(v).alias(c))
        elif t == "double":
            cols.append(v.try_cast("double").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
