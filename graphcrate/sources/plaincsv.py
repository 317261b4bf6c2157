"""Reading dump files the way older dump tools do: only a header and a delimiter.

Every column is a string named by the header of the files read; Spark's CSV
reader binds fields by position, trims nothing, reads an empty field as null
and splits a quoted value that spans lines into separate rows unless
``multiline`` is set (which keeps whole files in one task). This is the
lossy baseline the strict dump reader (``graphcrate.operators.dumpread``)
exists to replace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_plain(spark: SparkSession, path: str, sep: str = ",", multiline: bool = False) -> DataFrame:
    """All-string rows of the files at ``path`` plus the ``file_path`` each came from."""
    df = spark.read.option("header", "true").option("sep", sep)
    if multiline:
        df = df.option("multiLine", "true")
    out = df.csv(path)
    return out.select(F.col("_metadata.file_path").alias("file_path"), *[F.col(f"`{c}`") for c in out.columns])
