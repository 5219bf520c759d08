"""Intermediate tables in the shared folder, and gapless numbering over them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuelens.session import new_run_dir


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    This cuts the lineage: what follows reads stored rows instead of repeating
    the work, and a lost executor costs only its unfinished tasks.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage_numbered(df: DataFrame, by: str, order: list[str], position: str,
                   purpose: str) -> DataFrame:
    """Stage a table and number its rows from 0, gapless, within each value of ``by``.

    Rows are numbered inside the block that one task wrote; a value's blocks
    are then lined up by their counts. No task ever holds more of a hot value
    than one writing task did.
    """
    rows = stage(df.withColumn("_block", F.spark_partition_id()), purpose)
    before = Window.partitionBy(by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy(by, "_block").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .select(F.col(by).alias("_by"), F.col("_block").alias("_of"), "_before"))
    within = Window.partitionBy(by, "_block").orderBy(*order)
    return (rows.withColumn("_within", F.row_number().over(within) - 1)
            .join(blocks, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_block") == F.col("_of")))
            .withColumn(position, F.col("_before") + F.col("_within"))
            .drop("_block", "_within", "_by", "_of", "_before"))
