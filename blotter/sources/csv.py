"""CSV source and single-file CSV sink.

The raw extract and the cleaned table travel as CSV with a header line.
Reading either infers column types from the data or takes an explicit
schema (preferred in production: inference costs a full extra pass).
Writing keeps text byte-exact (no whitespace trimming), writes NULL as an
empty field, empty text as ``""`` and NaN as ``NaN``, and fails rather than
overwrite.  Text may hold line breaks, quotes and backslashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Reader and writer options shared by both directions so a round trip is exact.
_COMMON = {
    "header": "true",
    "nanValue": "NaN",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}

# What the parser puts in place of an empty field, to tell it from empty text in
# quotes: a character that Unicode keeps free of any meaning.
_EMPTY_FIELD = "\uffff"

# Numeric types from narrowest to widest, for widening inferred columns.
_NUMERIC_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4, T.FloatType: 5, T.DoubleType: 6}


def _rank(dtype: T.DataType) -> int:
    return _NUMERIC_RANK.get(type(dtype), 0)


def widen_numeric(df: DataFrame, declared: T.StructType) -> DataFrame:
    """Cast inferred numeric columns up to their declared type, never down.

    Inference picks the narrowest type that holds the values seen, so 64-bit
    identifiers whose current values fit in 32 bits come back as int; the
    declared extract schema restores them without overriding inference
    anywhere else.
    """
    wanted = {f.name.lower(): f.dataType for f in declared.fields}
    cols = []
    for f in df.schema.fields:
        target = wanted.get(f.name.lower())
        if target is not None and 0 < _rank(f.dataType) < _rank(target):
            cols.append(F.col(f.name).cast(target).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    multi_line: bool = True,
    widen_to: T.StructType | None = None,
) -> DataFrame:
    """Read CSV text with a header; infer types unless ``schema`` is given.

    ``multi_line=False`` lets Spark split large files, but only fits text without
    line breaks.  With inference, ``widen_to`` (a declared schema) widens numeric columns
    whose inferred type is narrower than declared.
    """
    reader = spark.read.options(**_COMMON, nullValue=_EMPTY_FIELD, multiLine=multi_line)
    if schema is not None:
        return reader.schema(schema).csv(path)
    df = reader.option("inferSchema", "true").csv(path)
    return widen_numeric(df, widen_to) if widen_to is not None else df


def write_csv(df: DataFrame, path: str, files: int | None = 1, mode: str = "error") -> str:
    """Write ``df`` as ``files`` CSV part files with a header into a new folder.

    With ``files=None`` every task writes its own file, which suits large tables.

    ``repartition`` (not ``coalesce``) keeps everything upstream of the write
    fully parallel; only the final write runs in ``files`` tasks.  With the
    default ``mode="error"`` the write fails when ``path`` already exists.
    """
    (
        (df.repartition(files) if files else df)
        .write.mode(mode)
        .options(**_COMMON, nullValue="")
        .option("quoteAll", "false")
        .option("escapeQuotes", "true")
        .csv(path)
    )
    return path
