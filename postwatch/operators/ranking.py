"""Row numbers within groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_rank(df: DataFrame, group: list[str], coarse: list[str], fine: list[str], name: str = "rank") -> DataFrame:
    """Add 1..n per ``group`` in the order of ``coarse``, then ``fine`` (column names, '-name' for descending).

    Tasks order only rows that agree in ``group`` and ``coarse``. Where these begin follows from the number of
    rows for each value of ``coarse``, a far smaller table.
    """
    def order(names: list[str]):
        return [F.col(c[1:]).desc() if c.startswith("-") else F.col(c).asc() for c in names]

    keys = [*group, *(c.lstrip("-") for c in coarse)]
    before = Window.partitionBy(*group).orderBy(*order(coarse)).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    starts = starts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order(fine)))
    return df.withColumn("_place", place).join(starts, keys).withColumn(
        name, (F.col("_start") + F.col("_place")).cast("int")).drop("_start", "_place")
