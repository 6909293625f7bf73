"""Which version of the dashboard readers see."""

from __future__ import annotations

from decimal import Decimal

from tillroll.schemas import SALES_DASHBOARD
from tillroll.sources.warehouse import Warehouse


def test_a_half_written_dashboard_is_never_current(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).create()
    assert wh.dashboard_version() is None and wh.dashboard().count() == 0
    rows = spark.createDataFrame([("Alpha", *[Decimal("1.00")] * 6)], SALES_DASHBOARD)
    assert wh.write_dashboard(rows) == 0
    broken = tmp_path / "wh" / "sales_dashboard_today" / "version=1"
    broken.mkdir()
    assert wh.dashboard_version() == 0 and wh.dashboard().count() == 1
    assert wh.write_dashboard(wh.dashboard().union(rows)) == 2
    assert wh.dashboard().count() == 2
