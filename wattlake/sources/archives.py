"""Archive file names: which table, archive period and chunk a file holds.

Monthly archives are named in two schemes:

* ``PUBLIC_DVD_<TABLE>_<yyyyMM>010000``            - up to July 2024, one chunk
* ``PUBLIC_ARCHIVE#<TABLE>#FILE<nn>#<yyyyMM>010000`` - from August 2024, chunked

Zipped copies may spell ``#`` as ``%23`` or ``%2523``; all spellings name
the same file.  The archive period is not the event month: the 00:00 stamp
on the 1st belongs to the previous month's archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DVD_PATTERN = r"^PUBLIC_DVD_(.+)_(\d{6})010000$"
ARCHIVE_PATTERN = r"^PUBLIC_ARCHIVE#([^#]+)#FILE(\d+)#(\d{6})010000$"


def normalise_name(name: Column) -> Column:
    """Undo percent-encoding of '#' (once or twice encoded) and drop any extension."""
    n = F.regexp_replace(F.regexp_replace(name, "(?i)%2523", "#"), "(?i)%23", "#")
    n = F.regexp_extract(n, r"([^/]*)$", 1)
    return F.regexp_replace(n, r"(?i)\.(csv|zip)$", "")


def archive_fields(name: Column) -> dict[str, Column]:
    """scheme, table_name, archive_period and chunk parsed from an archive name."""
    n = normalise_name(name)
    is_dvd = n.rlike(DVD_PATTERN)
    is_arc = n.rlike(ARCHIVE_PATTERN)
    scheme = F.when(is_dvd, "dvd").when(is_arc, "archive").otherwise("unknown")
    table = F.when(is_dvd, F.regexp_extract(n, DVD_PATTERN, 1)) \
        .when(is_arc, F.regexp_extract(n, ARCHIVE_PATTERN, 1))
    period = F.when(is_dvd, F.regexp_extract(n, DVD_PATTERN, 2)) \
        .when(is_arc, F.regexp_extract(n, ARCHIVE_PATTERN, 3))
    chunk = F.when(is_dvd, F.lit(1).cast("long")) \
        .when(is_arc, F.regexp_extract(n, ARCHIVE_PATTERN, 2).cast("long"))
    return {"scheme": scheme, "table_name": table, "archive_period": period, "chunk": chunk}


# Either naming scheme with '#' spelled as '#', '%23' or '%2523' and an optional
# extension: the archive period is the six digits before the closing 010000.
_SEP = "(?:#|%23|%2523)"
PERIOD_IN_NAME = (r"PUBLIC_(?:DVD_.+_|ARCHIVE" + _SEP + r".+" + _SEP + r"FILE\d+" + _SEP +
                  r")(\d{6})010000(?:\.[A-Za-z]+)?$")
CHUNK_IN_NAME = _SEP + r"FILE(\d+)" + _SEP + r"\d{6}010000(?:\.[A-Za-z]+)?$"


def archive_period(name: Column) -> Column:
    """yyyyMM archive period of a name of either scheme; NULL for other names.

    One regular expression per row, so it is cheap enough to evaluate on every
    row of a fact table; ``archive_fields`` gives the full classification.
    """
    period = F.regexp_extract(name, PERIOD_IN_NAME, 1)
    return F.when(period != "", period)


def archive_chunk(name: Column) -> Column:
    """Chunk number of an archive name (1 for the unchunked scheme); NULL for other names."""
    chunk = F.regexp_extract(name, CHUNK_IN_NAME, 1)
    return F.when(archive_period(name).isNotNull(),
                  F.when(chunk != "", chunk.cast("long")).otherwise(F.lit(1).cast("long")))


def period_start(period: Column) -> Column:
    """NTZ stamp of the first instant of a yyyyMM archive month."""
    return F.to_timestamp_ntz(F.concat(F.substring(period, 1, 4), F.lit("-"),
                                       F.substring(period, 5, 2), F.lit("-01 00:00:00")))


def with_archive_order(df: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Add _archive_period and _archive_chunk columns used to order republished rows.

    Names that match no scheme sort after every known archive.
    """
    name = F.col(source_col)
    return df.withColumn("_archive_period", F.coalesce(archive_period(name), F.lit("999999"))) \
             .withColumn("_archive_chunk", F.coalesce(archive_chunk(name), F.lit(2 ** 31)))
