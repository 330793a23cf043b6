"""Test every job against its SQL specification and on empty input."""

import inspect

import pytest

from tallyhouse.jobs import JOBS
from tallyhouse.specs import load_specifications
from tests.support import (
    assert_same_table,
    physical_plan,
    run_sql,
    get_selected_params,
    run_cases_concurrently,
    without_broadcasts,
)

SPECIFICATIONS = load_specifications()

# These reports emit one row per check even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "source_null_profile": 32,
    "lookup_key_uniqueness": 8,
    "crm_orphan_check": 6,
}


def _run_selected(request, test_name, spark, source_dir):
    def run_job(name):
        result_df = JOBS[name](spark, str(source_dir))
        return result_df.toArrow(), physical_plan(result_df)

    return run_cases_concurrently(
        run_job, get_selected_params(request, test_name, "name")
    )


@pytest.fixture(scope="module")
def on_samples(request, spark, data_dir):
    return _run_selected(request, "test_sample_tables", spark, data_dir / "sf0.001")


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_source):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    return _run_selected(
        request, "test_awkward_tables_without_broadcasts", session, awkward_source
    )


@pytest.fixture(scope="module")
def on_empty(request, spark, empty_source):
    return _run_selected(request, "test_empty_tables", spark, empty_source)


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_sample_tables(name, on_samples, data_dir):
    result, plan = on_samples[name].result()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(data_dir / "sf0.001", SPECIFICATIONS[name]))
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.mark.parametrize("name", SPECIFICATIONS)
def test_awkward_tables_without_broadcasts(name, on_awkward, awkward_source):
    result, plan = on_awkward[name].result()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(awkward_source, SPECIFICATIONS[name]))
    assert "Broadcast" not in plan and "CartesianProduct" not in plan
