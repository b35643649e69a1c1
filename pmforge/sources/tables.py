"""The eleven maintenance tables: declared schemas, scans and code cleaning.

Each table is read from ``<tables_dir>/<name>.parquet`` (a file or a folder
of parquet files, partitioned or not) and projected onto its declared
schema, so a job never depends on what a writer happened to infer. Only the
columns a job selects are read: the projection is applied before any other
step, so Catalyst prunes the rest at the scan, and filters on bare columns
(dates, ids) reach the parquet reader as pushed filters.

Codes in these tables are entered by hand: the same status appears as
``ACTIVE``, ``active`` and ``ACTIVE ``. Jobs compare codes ignoring case and
trailing blanks, so :func:`normalise_codes` rewrites the code columns of a
table into canonical form (upper case, trailing spaces removed) once, right
after the scan; every join and filter downstream then compares plain values.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()
_HRS = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEEKDAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")

SCHEMAS: dict[str, T.StructType] = {
    "pm": _schema(
        ("pmnum", _S), ("parent", _S), ("description", _S), ("status", _S),
        ("worktype", _S), ("location", _S), ("facility", _S), ("jpnum", _S),
        ("pmcounter", _I), ("frequency", _I), ("frequnit", _S),
        ("nextdate", _TS), ("firstdate", _TS), ("estdur", _HRS),
        *[(d, _I) for d in WEEKDAYS],
        ("rcglsegment", _S), ("workgroup", _S), ("craft", _S),
        ("pmownergroup", _S), ("priority", _I), ("sawtraining", _S),
    ),
    "locations": _schema(
        ("location", _S), ("description", _S), ("status", _S), ("address2", _S),
    ),
    "jobplan": _schema(
        ("jobplanid", _L), ("jpnum", _S), ("status", _S), ("description", _S),
        ("jpduration", _HRS),
    ),
    "joblabor": _schema(("jobplanid", _L), ("craft", _S), ("quantity", _HRS)),
    "pmsequence": _schema(("pmnum", _S), ("interval", _I), ("jpnum", _S)),
    "pmstatus": _schema(
        ("pmnum", _S), ("status", _S), ("changedate", _TS), ("changeby", _S), ("memo", _S),
    ),
    "workorder": _schema(
        ("wonum", _S), ("pmnum", _S), ("status", _S), ("worktype", _S),
        ("location", _S), ("reportdate", _TS), ("actfinish", _TS), ("description", _S),
    ),
    "labtrans": _schema(
        ("labtransid", _L), ("refwo", _S), ("laborcode", _S), ("craft", _S),
        ("transtype", _S), ("transdate", _TS), ("enterdate", _TS),
        ("regularhrs", _HRS), ("ot15", _HRS), ("ot20", _HRS), ("ot25", _HRS),
    ),
    "pmforecast": _schema(("pmnum", _S), ("forecastseqno", _I), ("forecastdate", _TS)),
    "pmforecastjp": _schema(
        ("pmnum", _S), ("rootancestor", _S), ("forecastseqno", _I), ("jpnum", _S),
    ),
    "crewroster": _schema(
        ("laborcode", _S), ("craft", _S), ("startdate", _TS), ("enddate", _TS), ("weeklyhours", _HRS),
    ),
    "alndomain": _schema(("domainid", _S), ("value", _S), ("description", _S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns holding codes or keys, per table: these compare ignoring case and
# trailing blanks. Free text (descriptions, memos, suburbs) is never touched.
CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "pm": (
        "pmnum", "parent", "status", "worktype", "location", "facility", "jpnum",
        "frequnit", "rcglsegment", "workgroup", "craft", "pmownergroup",
    ),
    "locations": ("location", "status"),
    "jobplan": ("jpnum", "status"),
    "joblabor": ("craft",),
    "pmsequence": ("pmnum", "jpnum"),
    "pmstatus": ("pmnum", "status"),
    "workorder": ("wonum", "pmnum", "status", "worktype", "location"),
    "labtrans": ("refwo", "craft", "transtype"),
    "pmforecast": ("pmnum",),
    "pmforecastjp": ("pmnum", "rootancestor", "jpnum"),
    "alndomain": ("domainid", "value"),
}


def code(c: str | Column) -> Column:
    """Canonical form of a code: upper case, trailing spaces removed.

    Leading spaces and other white space are kept; NULL stays NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.rtrim(col))


def table_path(tables_dir: str, name: str) -> str:
    """Location of one table under a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table and project it onto its declared schema.

    Columns are selected and cast by name, so extra columns in the files are
    ignored and a column stored with a narrower type is widened. Nothing is
    filtered or cleaned here; use :func:`normalise_codes` for codes.
    """
    schema = SCHEMAS[name]
    raw = spark.read.parquet(table_path(tables_dir, name))
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def normalise_codes(df: DataFrame, table: str, columns: Iterable[str] | None = None) -> DataFrame:
    """Rewrite the code columns of ``table`` (or the given ones) into canonical form.

    Idempotent: applying it twice gives the same rows. Columns missing from
    ``df`` (because a job projected them away) are skipped.
    """
    wanted = CODE_COLUMNS[table] if columns is None else tuple(columns)
    present = set(df.columns)
    return df.withColumns({c: code(c) for c in wanted if c in present})


def load_tables(
    spark: SparkSession, tables_dir: str, names: Iterable[str], normalised: bool = True
) -> dict[str, DataFrame]:
    """Scan several tables at once, with codes in canonical form by default."""
    out = {}
    for name in names:
        df = read_table(spark, tables_dir, name)
        out[name] = normalise_codes(df, name) if normalised else df
    return out
