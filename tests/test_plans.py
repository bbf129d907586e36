"""Test properties of report physical plans and the shared folder that only matter on a cluster."""

import re
from types import SimpleNamespace

import pytest

from pannier.plans.publishing import REPORTS
from pannier.workspace import get_shared_folder
from tests.support import physical_plan


@pytest.mark.parametrize("name", REPORTS)
def test_report_avoids_cross_joins_python_udfs_and_single_partition_sorts(
    spark, odd_tables, name
):
    plan = physical_plan(REPORTS[name](spark, odd_tables))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_tables):
    plan = physical_plan(REPORTS["active_riders"](spark, sample_tables))
    scan = next(line for line in plan.splitlines() if "Scan" in line)
    assert "PushedFilters: [IsNotNull(rider_id), IsNotNull(started_at)]" in scan
    assert "ReadSchema: struct<rider_id:bigint,started_at:timestamp_ntz>" in scan


def test_area_rollup_avoids_per_level_and_per_trip_rider_shuffles(spark, sample_tables):
    plan = physical_plan(REPORTS["area_rollup"](spark, sample_tables))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ]
    assert [keys for keys in reversed(shuffle_keys) if "rider_id" in keys] == [
        ["trip_id", "start_station_id", "rider_id", "fare"],
        ["start_station_id", "rider_id"],
        ["rider_id"],
    ]
    assert plan.count("Scan parquet") == 2


def test_shared_folder_is_read_from_session_config(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_folder_has_no_local_fallback_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
