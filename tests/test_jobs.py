"""Compare each job with its reference SQL on sample, edge-case and empty tables."""

import pytest

from flowline.errors import EmptyInputError
from flowline.registry import JOBS
from tests.support import assert_matches_sql, get_physical_plan, get_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
# Streaming jobs are tested on the edge-case tables separately, with micro-batches and restarts.
BATCH_JOBS_WITH_SQL = [
    name for name in JOBS_WITH_SQL if ".streaming." not in JOBS[name].__module__
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, job):
    result_df = JOBS[job](spark, sample_dir)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert_matches_sql(result_df, job, sample_dir)


@pytest.mark.usefixtures("cut_heavy_keys", "foreign_time_zone")
@pytest.mark.parametrize("job", BATCH_JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, job):
    assert_matches_sql(JOBS[job](spark, awkward_dir), job, awkward_dir)


@pytest.mark.parametrize(
    "job", [name for name in JOBS if name != "orders_batch_transform"]
)
def test_accepts_empty_tables(spark, empty_dir, job):
    result_df = JOBS[job](spark, empty_dir)
    if get_reference_sql(job):
        assert_matches_sql(result_df, job, empty_dir)
    else:
        assert result_df.count() <= 1


def test_batch_transform_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(EmptyInputError):
        JOBS["orders_batch_transform"](spark, empty_dir)
