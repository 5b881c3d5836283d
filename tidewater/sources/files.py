"""Readers and writers for the delimited, JSON and text files the jobs exchange.

All readers take a declared schema.  Writers refuse to replace an existing path unless
the caller asks for it (``mode="overwrite"``).  They keep values byte-for-byte: the CSV writer
does not trim white space, quotes fields that need it, and uses doubled quotes inside fields,
so a multi-line text with commas, quotes, tabs or edge spaces reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Stands for null while parsing, so that only an unquoted empty field reads as null.
NULL_SENTINEL = "\u0000"

# Options shared by the CSV writer and reader so that a round trip is lossless.
_CSV_COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    multi_line: bool = True,
    encoding: str = "UTF-8",
    drop_malformed: bool = False,
    sep: str = ",",
    line_sep: str | None = None,
) -> DataFrame:
    """Read CSV with a declared schema.

    ``multi_line`` allows quoted fields holding line breaks (such files are read one
    task per file).  ``drop_malformed`` drops rows whose fields do not parse into the
    schema; the schema is applied to every field so the outcome does not depend on
    which columns a query later uses.  ``line_sep`` states the line break; without it,
    the first break in a file decides, even one inside a quoted field.
    """
    reader = spark.read.schema(schema).options(**_CSV_COMMON)
    reader = reader.option("header", str(header).lower()).option("sep", sep)
    reader = reader.option("multiLine", str(multi_line).lower()).option("encoding", encoding)
    # An unquoted empty field is null; a quoted empty field is the empty string.
    reader = reader.option("nullValue", NULL_SENTINEL).option("emptyValue", "")
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    if drop_malformed:
        reader = reader.option("mode", "DROPMALFORMED").option("columnPruning", "false")
    else:
        reader = reader.option("mode", "FAILFAST")
    return reader.csv(path)


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row as one CSV line (column ``value``), as :func:`write_csv` writes it."""
    return df.select(F.to_csv(F.struct(*df.columns), _CSV_COMMON | {"emptyValue": '""'}).alias("value"))


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "errorifexists") -> None:
    """Write CSV without white-space trimming; fields holding separators are quoted.

    Null is written as an empty unquoted field and an empty string as ``""``, so the
    two stay distinct when read back with :func:`read_csv`.
    """
    (
        df.write.mode(mode)
        .options(**_CSV_COMMON)
        .option("header", str(header).lower())
        .option("emptyValue", '""')
        .csv(path)
    )


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = False,
    quoted: bool = False,
) -> DataFrame:
    """Read tab-separated text.  With ``quoted=False`` quote characters are literal."""
    reader = spark.read.schema(schema).option("sep", "\t").option("header", str(header).lower())
    reader = reader.option("mode", "FAILFAST")
    if not quoted:
        reader = reader.option("quote", "\u0000")
    return reader.csv(path)


def read_text_rows(spark: SparkSession, path: str, schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Read lines split on ``sep`` into the schema's string columns, quotes literal.

    A line with fewer fields yields nulls; extra fields are ignored.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), sep)
    cols = [
        F.try_element_at(parts, F.lit(i + 1)).cast(f.dataType).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return lines.select(*cols)


def write_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed TSV report: string values and column names quoted, numbers bare."""
    quoted_cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
        else:
            c = c.cast("string")
        quoted_cols.append(c.alias(f'"{f.name}"'))
    (
        df.select(*quoted_cols)
        .write.mode(mode)
        .option("sep", "\t")
        .option("header", "true")
        .option("quote", "\u0000")
        .option("quoteAll", "false")
        .option("escapeQuotes", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`write_report` back into typed columns."""
    raw = (
        spark.read.option("sep", "\t")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .schema(schema)
        .csv(path)
    )
    return raw


def read_bulk_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a bulk-load NDJSON file: action lines (``{"index": ...}``) alternate with records.

    Action lines are recognised by their single top-level action key and dropped; the
    remaining lines are parsed with the declared schema.
    """
    lines = spark.read.text(path)
    action = F.col("value").rlike(r'^\s*\{\s*"(index|create|update|delete)"\s*:')
    return lines.filter(~action & (F.trim("value") != "")).select(
        F.from_json("value", schema).alias("r")
    ).select("r.*")


def write_bulk_json(df: DataFrame, path: str, index: str, mode: str = "errorifexists") -> None:
    """Write records as bulk-load NDJSON, each preceded by its action line."""
    action = F.lit('{"index":{"_index":"' + index + '"}}')
    df.select(F.concat_ws("\n", action, F.to_json(F.struct(*df.columns))).alias("value")).write.mode(
        mode
    ).text(path)


def read_posts_json(
    spark: SparkSession, path: str, schema: T.StructType, timestamp_format: str = TIMESTAMP_FORMAT
) -> DataFrame:
    """Read archived status objects (JSON lines) with a declared nested schema."""
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    return reader.option("timestampFormat", timestamp_format).json(path)


def write_posts_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write status objects as JSON lines with microsecond UTC timestamps."""
    df.write.mode(mode).option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it when absent.

    The write is one job under Spark's commit protocol: if any stage fails, no file
    of the batch becomes visible.
    """
    df.write.mode("append").parquet(path)


def concat_by_position(frames: list[DataFrame]) -> DataFrame:
    """Append frames by column position under the first frame's column names."""
    first = frames[0]
    out = first
    for other in frames[1:]:
        if len(other.columns) != len(first.columns):
            raise ValueError("frames differ in column count")
        renamed = other.select(
            *[F.col(f"`{o}`").cast(f.dataType).alias(f.name) for o, f in zip(other.columns, first.schema.fields)]
        )
        out = out.union(renamed)
    return out


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a headed CSV file (only the header is read)."""
    return spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(path).columns


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file with every column read as text, under its own header names."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in csv_header(spark, path)])
    return read_csv(spark, path, schema, header=True)
