"""Plan shape of the flagship report: pruned scan, partial window limit before
the shuffle, broadcast region join, no Python in the plan."""

from parcela.plans import report

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython")


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_rows_plan(spark, sf001):
    plan = _executed(report.listings_with_region(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan
    assert not any(p in plan for p in PYTHON_NODES)
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "listings" in line]
    assert scans and all("data_description" not in s and "data_images" not in s for s in scans)


def test_report_has_no_python(spark, sf001):
    df = report.regional_price_report(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(p in plan for p in PYTHON_NODES)
