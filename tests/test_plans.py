"""Plan shapes that matter at scale: native expressions only, one scan, pruned columns, top-k before the shuffle."""

import contextlib
import io

from compare import data_dir
from fleetpulse.operators.normalize import split_readings
from fleetpulse.plans import device_reports
from fleetpulse.sources.tables import read_device_readings

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_flagship_reads_and_shuffles_the_readings_once(spark):
    df = device_reports.hourly_rollup(spark, data_dir("sf0.01"))
    df.collect()
    plan = plan_text(df)
    assert "isFinalPlan=true" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
    assert "PushedFilters: [IsNotNull(device_id)]" in final


def test_latest_readings_limits_each_task_before_the_shuffle(spark):
    plan = plan_text(device_reports.latest_readings(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan
    assert plan.index("WindowGroupLimit") != plan.rindex("WindowGroupLimit")


def test_columns_are_pruned_at_the_scan(spark):
    plan = plan_text(device_reports.distinct_devices(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<device_id:string>" in plan


def test_no_window_over_the_readings_is_keyed_by_device_alone(spark):
    """A busy device must spread over many tasks: windows over readings are keyed by (device, chunk)."""
    import re

    plan = plan_text(device_reports.hourly_rollup(spark, data_dir("sf0.001")), "formatted")
    windows = []
    for block in plan.split("\n\n"):
        if re.match(r"\(\d+\) Window", block):
            inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", block).group(1)
            keys = re.search(r"\], \[([^\[\]]*)\], \[[^\[\]]*\]\s*$", block).group(1)
            windows.append(({c.split("#")[0] for c in inputs.split(", ")}, [c.split("#")[0] for c in keys.split(", ")]))
    assert windows
    for inputs, keys in windows:
        if "temperature" in inputs:
            assert keys == ["device_id", "_chunk"], keys
        else:
            assert inputs <= {"device_id", "_chunk", "_block", "_tail"}, inputs


def scan_filters(df):
    return [line for line in plan_text(df).splitlines() if "Filter (" in line]


def test_heatmap_does_not_filter_on_parsed_coordinates(spark):
    filters = scan_filters(device_reports.position_heatmap(spark, data_dir("sf0.001")))
    assert filters and not any("location" in line for line in filters)


def test_long_form_joins_nothing(spark):
    """Empty minutes are added to the others, so a report without them doesn't generate any."""
    plan = plan_text(device_reports.minute_max_long(spark, data_dir("sf0.001")))
    assert "Join" not in plan and "Generate" not in plan
    assert "Join" not in plan_text(device_reports.resample_minute(spark, data_dir("sf0.001")))


def test_ingest_tests_canonical_rows_first(spark):
    """The filter of accepted rows must not build the list of reasons, nor parse rows that can't be faulty."""
    accepted, _ = split_readings(read_device_readings(spark, data_dir("sf0.001")))
    filters = scan_filters(accepted)
    assert filters and not any("size(" in line for line in filters)


def test_both_latest_reports_leave_old_rows_out(spark):
    for report in (device_reports.latest_readings, device_reports.latest_readings_legacy):
        assert "_since" in plan_text(report(spark, data_dir("sf0.001"))), report.__name__
