"""Warehouse load: six appended tables, counts observed while writing, reruns append again."""

from __future__ import annotations

import os

from paddock import jobs
from paddock.plans.warehouse import build_star
from paddock.sources.feeds import read_feeds


def test_load_appends_and_reports_rows(spark, data_root, scratch_dir):
    folder = os.path.join(data_root, "sf0.001")
    star = build_star(read_feeds(spark, folder))
    want = {name: df.count() for name, df in star.items()}
    wh = os.path.join(scratch_dir, "wh")
    first = {r["table_name"]: r["rows_loaded"] for r in jobs.load_star(spark, folder, wh).collect()}
    assert first == want
    second = {r["table_name"]: r["rows_loaded"] for r in jobs.load_star(spark, folder, wh).collect()}
    assert second == want
    for name, n in want.items():
        table = spark.read.parquet(os.path.join(wh, name))
        assert table.count() == 2 * n
        kinds = {f.dataType.typeName() for f in table.schema.fields}
        assert kinds <= {"long", "double", "timestamp_ntz", "timestamp", "string"}
