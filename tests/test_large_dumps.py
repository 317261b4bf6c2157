"""Jobs whose work must not grow with the number of dumps or files, or pass through one task."""

from __future__ import annotations

import os

import pytest

from graphcrate import jobs
from graphcrate.graph import Catalog, LabelRef
from graphcrate.plans import restore
from graphcrate.sources import dumps

CITY = LabelRef("geo", "tag", "city")
LINES = "dump_id string, file_name string, line_no bigint, delimiter string, line string"


def catalog(spark) -> Catalog:
    schema = spark.createDataFrame([], "_vertexId string, people int").schema
    return Catalog({CITY: schema})


def test_many_dumps_are_counted_in_two_steps(spark, scratch, monkeypatch):
    texts = ["_vertexId,people", "a,1", "b,", "c,x"]
    rows = [(f"d{d}", "tag__geo__city.csv", n, ",", f"{t}" if n < 2 else f"{d}{t}") for d in range(5) for n, t in enumerate(texts, 1)]
    spark.createDataFrame(rows, LINES).write.parquet(f"{scratch}/dump_lines.parquet")
    catalog(spark).to_table(spark).write.parquet(f"{scratch}/label_schema.parquet")
    calls, update = [], jobs.update_census
    monkeypatch.setattr(jobs, "update_census", lambda *args: calls.append(1) or update(*args))
    got = {(r.dump_id, r.column_name): (r.n_records, r.n_filled, r.n_distinct_estimate) for r in jobs.census_history(spark, scratch).collect()}
    assert len(calls) == 2
    for d in range(5):
        assert got[f"d{d}", "_vertexId"] == pytest.approx((2 * d + 2, 2 * d + 2, 2 * d + 2), rel=0.01)
        assert got[f"d{d}", "people"] == pytest.approx((2 * d + 2, d + 1, 1), rel=0.01)


def test_files_are_imported_together_but_each_alone(spark, scratch):
    files = {}
    for folder, sep, text in (("one", ",", "_vertexId,people\na,1\na,2\nb,x\n"), ("two", "|", "people|_vertexId\n7|a\n"), ("none", ",", "_vertexId,people\n")):
        os.makedirs(f"{scratch}/{folder}")
        path = f"{scratch}/{folder}/tag__geo__city.csv"
        with open(path, "w") as f:
            f.write(text)
        files[path] = sep
    report = restore.import_single_files(spark, files, f"{scratch}/out", catalog(spark))
    assert {r.dump_id: (r.rows_read, r.rows_rejected, r.rows_stored) for r in report.collect()} == {"one": (3, 1, 1), "two": (1, 0, 1), "none": (0, 0, 0)}
    stored = spark.read.parquet(f"{scratch}/out/{CITY.dir_name}")
    assert {(r.dump_id, r["_vertexId"], r.people) for r in stored.collect()} == {("one", "a", 2), ("two", "a", 7)}
    refused = spark.read.parquet(f"{scratch}/out/_rejects/{CITY.dir_name}").collect()
    assert [(r.dump_id, r.line_no, r.reason) for r in refused] == [("one", 4, "bad_value")]
    for bad, error in ((f"{scratch}/one/city.csv", ValueError), (f"{scratch}/three/tag__geo__city.csv", Exception)):
        with pytest.raises(error):
            restore.import_single_files(spark, {**files, bad: ","}, f"{scratch}/failed", catalog(spark))
        assert not os.path.exists(f"{scratch}/failed")


def test_only_lines_with_quotes_are_ordered(spark):
    # The open quote is made up for the test.
    texts = ["_vertexId,people", "a,1", '"b', "c", "d", 'e",2', "f,3"]
    lines = spark.createDataFrame([("d", "tag__geo__city.csv", n, ",", t) for n, t in enumerate(texts, 1)], LINES)
    recs = dumps.records(lines, resume=True)
    assert {r.line_no: r.text for r in recs.collect()} == {1: texts[0], 2: "a,1", 3: '"b\nc\nd\ne",2', 7: "f,3"}
    plan = recs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    windows = [i for i, line in enumerate(plan) if "Window [" in line]
    assert windows and all(any("Contains(line" in line for line in plan[i:]) for i in windows)
