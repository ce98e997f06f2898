"""The command line and its query catalogue."""

from __future__ import annotations

import os

from cabsight.__main__ import main
from cabsight.plans.catalog import catalog
from tests.test_sql_parity import CASES


def test_catalog_covers_checked_queries():
    assert set(CASES) <= set(catalog())


def test_list_and_run(spark, data_root, capsys, scratch):
    main(["list"])
    assert "hourly_stats" in capsys.readouterr().out.split()
    out = os.path.join(scratch, "hourly")
    main(["run", "hourly_stats", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() >= 24
