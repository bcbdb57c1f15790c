"""Numbers the rows of large groups without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, order: list[str], buckets: int, name: str) -> DataFrame:
    """Add ``name``: a gapless number from 0 within each ``group``, in an order fixed by hashes.

    Rows are dealt to ``buckets`` per group by a hash of ``order``, numbered within
    their bucket, and shifted by the sizes of the buckets before it.  A group with a
    third of all rows is thus spread like any other.  NULL is a group of its own.
    """
    dealt = rows.withColumns({
        "_group": F.struct(F.col(group)), "_bucket": F.pmod(F.xxhash64(*order), F.lit(buckets)),
    })
    before = Window.partitionBy("_group").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("_group", "_bucket").agg(F.count("*").alias("_n"))
        .select("_group", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("_group", "_bucket").orderBy(*order)
    return (
        dealt.join(offsets, ["_group", "_bucket"])
        .withColumn(name, F.col("_offset") + F.row_number().over(within) - 1)
        .drop("_group", "_bucket", "_offset")
    )
