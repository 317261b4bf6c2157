"""Rows forwarded to a store as they arrive, late and out of order, with a stop in between; all rows are invented."""

from __future__ import annotations

import pytest

from graphcrate.graph import LabelRef
from graphcrate.sinks.batchfiles import folder_sender
from graphcrate.streaming.replicate_stream import held_rows, replicate

REF = LabelRef("s", "tag", "a")


def test_old_versions_never_replace_newer_ones_and_a_restart_loses_nothing(spark, scratch):
    arrivals = [
        [(i, f"2025-01-{1 + i % 9:02d} 00:00:00") for i in range(1300)],
        [(1, "2024-01-01 00:00:00"), (2, "2026-01-01 00:00:00"), (2, "2025-06-01 00:00:00"), (5000, "2024-05-05 00:00:00.000001")],
        [(2, "2025-12-31 00:00:00"), (1, "2025-02-02 00:00:00")],
    ]
    for i, rows in enumerate(arrivals):
        df = spark.createDataFrame(rows, "_vertexId bigint, t string").selectExpr("_vertexId", "cast(t as timestamp_ntz) updated_at")
        df.coalesce(1).write.mode("append").parquet(f"{scratch}/source")
    stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/source")

    def run(broken):
        def sender_for(batch_id):
            into_folder = folder_sender(f"{scratch}/store/batch={batch_id}")

            def send(rows):
                into_folder(rows)
                if broken and batch_id == 1:
                    raise OSError("the store went away")

            return send

        replicate(stream, REF, sender_for, f"{scratch}/receipts", f"{scratch}/progress", batch_size=100).awaitTermination()

    with pytest.raises(Exception, match="went away"):
        run(broken=True)
    receipts = lambda: spark.read.parquet(f"{scratch}/receipts")
    assert [r.batch_folder for r in receipts().selectExpr("regexp_extract(input_file_name(), 'batch=([0-9]+)', 1) batch_folder").distinct().collect()] == ["0"]
    run(broken=False)
    expected: dict = {}
    for key, time in (row for rows in arrivals for row in rows):
        expected[str(key)] = max(expected.get(str(key), ""), time)
    held = {r.source_id: str(r.updated_at) for r in held_rows(spark, f"{scratch}/store", REF).collect()}
    assert held == expected
    sizes = [r.n_rows for r in receipts().collect()]
    assert sum(sizes) == 1300 + 3 + 2 and 1 <= min(sizes) and max(sizes) <= 100
