"""Unioning archive vintages whose columns differ.

Older archives lack columns added later and may order columns differently.
Frames are unioned by column name; a column absent from a frame becomes a
NULL of the column's declared type, so the result schema never depends on
which vintages a window happens to touch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def union_vintages(frames: Sequence[DataFrame], schema: T.StructType | None = None) -> DataFrame:
    """UNION ALL by name; absent columns are typed NULLs.  Rows are never deduplicated.

    Without a declared schema, column types come from the frames that have them.
    """
    if not frames:
        raise ValueError("no frames to union")
    if schema is None:
        fields: dict[str, T.StructField] = {}
        for f in frames:
            for fld in f.schema.fields:
                fields.setdefault(fld.name, fld)
        schema = T.StructType(list(fields.values()))
    aligned = []
    for f in frames:
        cols = [F.col(fld.name).cast(fld.dataType).alias(fld.name) if fld.name in f.columns
                else F.lit(None).cast(fld.dataType).alias(fld.name) for fld in schema.fields]
        aligned.append(f.select(*cols))
    out = aligned[0]
    for f in aligned[1:]:
        out = out.unionByName(f)
    return out
