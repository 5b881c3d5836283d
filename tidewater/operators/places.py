"""Map free-text author locations to countries through an alias table.

A location is split on commas, each piece trimmed and compared with the aliases
ignoring case; the last matching piece decides.  No match (an empty location included)
gives ``'Other'`` and a missing location ``'None'``.

Only distinct locations are looked up.  Aliases that differ only by case count as one, with
the alphabetically last country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import trim_ws


def _pieces(location: Column) -> Column:
    return F.transform(F.split(location, ","), lambda p: F.lower(trim_ws(p)))


def with_country(
    df: DataFrame, aliases: DataFrame, location: str = "location", out: str = "country"
) -> DataFrame:
    """Add the country column ``out`` for the location column ``location``."""
    locs = df.select(F.col(location).alias("_loc")).where("_loc is not null").distinct()
    parts = locs.select("_loc", F.posexplode(_pieces(F.col("_loc"))).alias("_pos", "_piece"))
    keyed = aliases.select(F.lower("alias").alias("_piece"), F.col("country").alias("_c"))
    keyed = keyed.groupBy("_piece").agg(F.max("_c").alias("_c"))
    hits = parts.join(keyed, on="_piece", how="inner").groupBy("_loc").agg(
        F.max_by("_c", "_pos").alias("_hit")
    )
    found = F.when(F.col(location).isNull(), F.lit("None")).otherwise(F.coalesce("_hit", F.lit("Other")))
    return df.join(hits, F.col(location) == F.col("_loc"), "left").withColumn(out, found).drop("_loc", "_hit")
