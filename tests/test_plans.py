"""Physical plans: pushdown, pruning, no Python on the pipeline path, balanced windows."""

import re

import pytest
from fleetspark.plans import dashboard, features, pipeline
from tests.oracle import data_dir


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _windows(plan: str) -> list[tuple[str, str]]:
    """(partition spec, order spec) of every Window operator."""
    specs = []
    for line in plan.splitlines():
        m = re.search(r"windowspecdefinition\(([^)]*?)(?:,\s*specifiedwindowframe|\))", line)
        if m:
            specs.append(re.sub(r"#\d+L?", "", m.group(1)))
    return specs


@pytest.mark.parametrize("query", [pipeline.silver_hourly, pipeline.gold_device_metrics,
                                   pipeline.factory_defect_rate, dashboard.weekly_inspections,
                                   features.ewma_residual, features.forward_fill])
def test_no_python_on_pipeline_path(spark, query):
    plan = _plan(query(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_anomaly_filter_reaches_scan(spark):
    plan = _plan(pipeline.anomaly_any(spark, data_dir("sf0.01")))
    assert "PushedFilters: [Or(" in plan
    read = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "source_file" not in read and "airflow_rate" not in read


def test_silver_scan_prunes_unused_columns(spark):
    plan = _plan(pipeline.silver_hourly(spark, data_dir("sf0.01")))
    for read in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        assert "airflow_rate" not in read and "arrived_at" not in read and "source_file" not in read


@pytest.mark.parametrize("query", [features.ewma_residual, features.forward_fill, features.fill_gaps,
                                   features.lagged_airflow, features.delayed_labels,
                                   features.device_percentiles])
def test_no_window_over_a_whole_device(spark, query):
    specs = _windows(_plan(query(spark, data_dir("sf0.01"))))
    assert specs
    for spec in specs:
        # A window ordered by the rows' own time or id must also be keyed by a
        # chunk, block or value bucket; windows keyed by the device alone only
        # run over small per-chunk summaries.
        if "reading_id" in spec or "timestamp" in spec:
            assert any(key in spec for key in ("_chunk", "_blk", "_b,", "_b ")), spec
