"""Row numbers over a total order of a whole DataFrame, without funnelling
the rows through one task.

A window with no partitioning moves every row into a single task. Instead,
the rows are range-partitioned and sorted within partitions, stored with a
reliable checkpoint (so partition contents and order are fixed), counted per
partition, and numbered as the partition's offset plus the row's position,
which `monotonically_increasing_id` carries in its low 33 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sitelens.sources.store import shared_dir

_LOW_BITS = (1 << 33) - 1


def global_row_number(df: DataFrame, order, name: str = "rank") -> DataFrame:
    """Add `name` = 1, 2, ... following `order` (a list of sort columns)."""
    spark = df.sparkSession
    shared_dir(spark)  # make sure a reliable checkpoint folder is set
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sorted_rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = sorted_rows.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a single-task window here is bounded by n.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name,
        (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("long"),
    )
    return out.drop("_mid", "_part", "_off")
