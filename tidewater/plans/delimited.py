"""Appending delimited files by column position.

The merged rows are written in parallel as part files of one folder, the first of which
holds only the header line: the part files in name order are one CSV with a single
header.  No task ever has to hold the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.files import concat_by_position, csv_lines, read_csv, read_headed_csv
from tidewater.sources.tables import read_table
from tidewater.workspace import run_folder


def write_single_header_csv(spark: SparkSession, df: DataFrame, out: str) -> None:
    names = ",".join('"' + c.replace('"', '""') + '"' for c in df.columns)
    # The header needs a file to itself, but a union may merge frames of one partition each.
    header = spark.range(0, 2, 1, 2).where("id = 0").select(F.lit(names).alias("value"))
    header.union(csv_lines(df)).write.text(out)


def read_single_header_csv(spark: SparkSession, out: str, schema) -> DataFrame:
    """Read the rows back: all part files but the first, which is the header."""
    rows = read_csv(spark, out, schema, header=False, line_sep="\n")
    return rows.where(~F.col("_metadata.file_name").startswith("part-00000"))


def concat_frames(spark: SparkSession, frames: list[DataFrame], out: str) -> DataFrame:
    """Append frames by position under the first one's names, write, and read back."""
    merged = concat_by_position(frames)
    write_single_header_csv(spark, merged, out)
    return read_single_header_csv(spark, out, merged.schema)


def concat_csv_files(spark: SparkSession, paths: list[str], out: str) -> DataFrame:
    """Append headed CSV files by position under the first file's header.

    Each file is read with its own header; later files' rows go under the first
    file's column names whatever theirs are.  Duplicates stay.
    """
    return concat_frames(spark, [read_headed_csv(spark, p) for p in paths], out)


def csv_concat_from_tables(spark, root, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "csv_concat")
    first = read_table(spark, root, "stance_raw")
    second = read_table(spark, root, "lang_corpus")
    return concat_frames(spark, [first, second], out)


CSV_CONCAT_SQL = """
SELECT tweet, existence, existence_confidence FROM stance_raw
UNION ALL
SELECT text, lang, corpus FROM lang_corpus
"""
