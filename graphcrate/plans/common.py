"""Shared steps of the whole-graph jobs: committing outputs and counting during writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphcrate import storage


def commit_parquet(df: DataFrame, path: str, *folder_by: str) -> bool:
    """Write ``df`` to ``path`` so that the folder appears only once complete.

    The rows go to a fresh attempt folder beside ``path`` which is renamed to
    ``path`` after the write job commits. When ``path`` already exists (an
    earlier run finished it) nothing is written and False is returned. An
    interrupted attempt leaves only an ``_attempt-*`` folder, which Spark
    doesn't read, never a partial ``path``. Each value of the ``folder_by``
    columns gets a folder of its own in ``path``.
    """
    spark = df.sparkSession
    if storage.exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex[:12]}-{name}"
    df.write.mode("errorifexists").partitionBy(*folder_by).parquet(attempt)
    storage.rename(spark, attempt, path)
    return True


def observed_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by whatever action runs ``df`` next."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def observed_value(obs: Observation) -> int:
    return int(obs.get.get("n", 0) or 0)


def in_load_order(labels, work, max_parallel: int = 8) -> dict:
    """Run ``work(ref)`` for every label: all tags first, then all edges.

    Labels of one phase run as concurrent Spark jobs submitted from driver
    threads, so small labels do not leave the cluster idle while a large one
    runs; no edge label starts before every tag label has finished. Returns
    ``{ref: result}``.
    """
    from concurrent.futures import ThreadPoolExecutor

    from graphcrate.graph import EDGE, TAG

    labels = list(labels)
    results = {}
    for kind in (TAG, EDGE):
        phase = [r for r in labels if r.kind == kind]
        if not phase:
            continue
        with ThreadPoolExecutor(max_workers=max(1, min(max_parallel, len(phase)))) as pool:
            for ref, res in zip(phase, pool.map(work, phase)):
                results[ref] = res
    return results


def count_transferred(df: DataFrame, write) -> int:
    """Run ``write(df)`` and return the number of rows it wrote, counted in the same pass."""
    counted, obs = observed_count(df)
    write(counted)
    return observed_value(obs)
