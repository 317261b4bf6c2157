"""The census kept from dump to dump, against counting everything anew."""

from __future__ import annotations

import math
import os

import pytest

import dumpref
from graphcrate import jobs
from graphcrate.plans.census_history import update_census


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def dump_dir(request):
    from conftest import data_root

    return os.path.join(data_root(), request.param)


def comparable(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def test_census_after_each_dump(spark, scratch, dump_dir):
    files, delim, schema = dumpref.load(dump_dir)
    recs, expected = dumpref.records(files, delim), {}
    dumps = sorted({d for d, _ in files})
    for label, columns in schema.items():
        rows = [(d, row) for d, _, _, reason, row in dumpref.conform(recs, schema, label) if reason is None]
        for dump in dumps:
            seen = [row for d, row in rows if d <= dump]
            for i, (name, _) in enumerate(columns):
                values = [comparable(row[i]) for row in seen if row[i] is not None]
                expected[dump, *label, i, name] = (len(seen), len(values), len(set(values)))
    got = {tuple(r)[:6]: tuple(r)[6:] for r in jobs.census_history(spark, dump_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (n_records, n_filled, n_distinct) in expected.items():
        assert got[key][:2] == (n_records, n_filled) and abs(got[key][2] - n_distinct) <= 0.05 * n_distinct


def test_a_dump_counts_once_and_in_order(spark, scratch, dump_dir):
    lines, catalog = jobs.lines_of(spark, dump_dir), jobs.catalog_of(spark, dump_dir)
    first, last = [f(r.dump_id for r in lines.select("dump_id").distinct().collect()) for f in (min, max)]
    once = update_census(lines.where(lines.dump_id == last), f"{scratch}/census", catalog).collect()
    again = update_census(lines.where(lines.dump_id == last), f"{scratch}/census", catalog).collect()
    assert sorted(once) == sorted(again)
    with pytest.raises(ValueError, match="already counted"):
        update_census(lines.where(lines.dump_id == first), f"{scratch}/census", catalog)
