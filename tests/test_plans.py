"""Tests for physical query plans: scans, shuffles and disallowed operators."""

from __future__ import annotations

import re

import pytest

from hustings import catalog

JOBS = catalog.get_jobs()

# Skip writing and iterative jobs: their plans only scan the written output or a checkpoint.
ITERATIVE_JOBS = {"label_clusters", "scenario_transfer_model", "source_clusters"}
READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in catalog.get_job_options(job) and name not in ITERATIVE_JOBS
]


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        JOBS[name](spark, small_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_avoids_cross_joins_python_udfs_and_single_partition_bottlenecks(
    plan_of, name
):
    plan = plan_of(name)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    for shuffle_input in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "keys=[]" in shuffle_input


def test_weighted_average_prunes_columns_and_aggregates_before_shuffle(plan_of):
    plan = plan_of("weighted_average", "formatted")
    columns = "contest_id:bigint,source:string,scenario_id:string,scenario:string,entity:string"
    assert f"ReadSchema: struct<{columns},score:string,sample_size:string>" in plan
    assert (
        "PushedFilters: [IsNotNull(scenario), IsNotNull(source), IsNotNull(entity)]"
        in plan
    )
    assert "Python" not in plan and "Arrow" not in plan
    shuffle_inputs = re.findall(
        r"Exchange hashpartitioning.*\n(.*)", plan_of("weighted_average")
    )
    assert "partial_sum" in shuffle_inputs[-1]


def test_filter_is_pushed_down_without_shuffle(plan_of):
    plan = plan_of("filter_scenario", "formatted")
    assert "EqualTo(scenario,united centre), In(source, [" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "latest_leaders",
        "duel_summary",
        "duel_winners",
        "measure_detail",
        "programme_totals",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(name)
    )
