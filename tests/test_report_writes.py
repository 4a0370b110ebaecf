"""The report jobs write the rows they return."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cityreport import jobs
from cityreport.sources import report_store


@pytest.mark.parametrize(
    "job",
    [
        jobs.city_daily_report,
        jobs.city_daily_report_carry_forward,
        jobs.city_report_history,
        jobs.city_report_history_carry_forward,
    ],
)
def test_target_holds_the_returned_rows(spark, sf0001, tmp_path, job):
    target = str(tmp_path / "report")
    rows = job(spark, sf0001, target=target)
    stored = report_store.read_report(spark, target)
    assert rows.count() == stored.count() > 0
    assert rows.exceptAll(stored).count() == 0
    assert stored.groupBy("day", "city_id", "city_name").count().where(F.col("count") > 1).count() == 0
