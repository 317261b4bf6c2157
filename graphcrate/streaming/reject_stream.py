"""Quality counts of dumps as they arrive: records and refusals per dump and label.

The source is the stream of dump lines that ``dump_stream`` imports. Each
micro-batch leaves one finished folder ``<out>/batch=<n>``, readable at once;
a batch replayed after a restart finds its folder and is not counted again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphcrate import storage
from graphcrate.graph import REASON_TMP, Catalog
from graphcrate.operators import dumpread
from graphcrate.plans.common import commit_parquet
from graphcrate.sources import dumps

LABEL = ["dump_id", "space", "kind", "label"]

# Damaged records count as malformed, every other reason for itself.
COUNTED = {r: [r] for r in dumpread.REJECT_REASONS if r != dumpread.DAMAGED}
COUNTED["malformed"].append(dumpread.DAMAGED)


def quality_counts(lines: DataFrame, catalog: Catalog) -> DataFrame:
    """Per dump and label with a routed file: n_records, one count per reason, n_accepted."""
    staged, _ = dumpread.stage_records(lines, storage.new_work_path(lines.sparkSession, "records"))
    per_label = []
    for ref in catalog:
        c = dumpread.conform_records(dumpread.staged_label(staged, ref), ref, catalog[ref])
        name = [F.lit(v).alias(n) for n, v in (("space", ref.space), ("kind", ref.kind), ("label", ref.label))]
        per_label.append(c.select("dump_id", *name, REASON_TMP))
    reason = F.col(REASON_TMP)
    counts = reduce(DataFrame.union, per_label).groupBy(*LABEL).agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count_if(reason.isin(*reasons)).alias(f"n_{name}") for name, reasons in COUNTED.items()],
        F.count_if(reason.isNull()).alias("n_accepted"),
    )
    known = F.broadcast(catalog.to_table(lines.sparkSession).select("space", "kind", "label").distinct())
    files = dumps.route(dumps.entries(lines)).select(*LABEL).distinct().join(known, LABEL[1:], "left_semi")
    return files.join(counts, LABEL, "left").na.fill(0)


def run_quality_stream(lines: DataFrame, catalog: Catalog, out: str, checkpoint: str | None = None) -> DataFrame:
    """Count everything that has arrived, then return the counts of all batches so far."""

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        commit_parquet(quality_counts(batch.select(*dumps.LINES_COLUMNS), catalog), f"{out}/batch={batch_id}")

    query = (
        lines.writeStream.option("checkpointLocation", checkpoint or f"{out}/_checkpoint")
        .foreachBatch(count_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return lines.sparkSession.read.parquet(out).drop("batch")
