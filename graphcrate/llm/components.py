"""Connected components of a graph of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphcrate import storage


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back, which cuts its lineage."""
    spark, path = df.sparkSession, storage.new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id of ``links(a, b)``; a component is named by its smallest id.

    Each step points every vertex to its smallest neighbour, follows two
    pointers, and keeps only links between what is left. The number of steps
    grows with the logarithm of the longest chain, and links only shrink.
    """
    links = stage(links.where("a <> b").distinct(), "links")
    both = links.union(links.select("b", "a"))
    labels = both.select(F.col("a").alias("id"), F.col("a").alias("component")).distinct()
    while links.limit(1).count():
        both = links.select(F.col("a").alias("v"), F.col("b").alias("w")).union(links.select("b", "a"))
        up = stage(both.groupBy("v").agg(F.least("v", F.min("w")).alias("p")), "pointers")
        jump = up.join(up.select(F.col("v").alias("p"), F.col("p").alias("q")), "p").select("v", "q")
        jump = stage(jump, "pointers")
        labels = labels.join(jump.withColumnRenamed("v", "component"), "component", "left")
        labels = stage(labels.select("id", F.coalesce("q", "component").alias("component")), "labels")
        links = links.join(jump.select(F.col("v").alias("a"), F.col("q").alias("pa")), "a")
        links = links.join(jump.select(F.col("v").alias("b"), F.col("q").alias("pb")), "b")
        links = stage(links.select(F.col("pa").alias("a"), F.col("pb").alias("b")).where("a <> b").distinct(), "links")
    return labels
