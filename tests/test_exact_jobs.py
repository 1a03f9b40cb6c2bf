"""Compare jobs that have exact results with their reference SQL and check their physical plans."""

from importlib.resources import files

import pytest
from pyspark.sql import DataFrameWriter
from tests.support import assert_same_rows, data_dir, get_physical_plan, run_sql
from wattscreen.plans.catalogue import discover_jobs
from wattscreen.plans.statements import load_statement
from wattscreen.runtime.scratch import materialise

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [
    name
    for name in JOBS
    if (files("wattscreen.plans") / "sql" / f"{name}.sql").is_file()
]
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "percentile(",
)


def assert_no_forbidden_operators(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]


@pytest.fixture(scope="module", autouse=True)
def plans_of_all_writes_are_checked():
    """Check the plan of every write, since a materialised result's plan hides the operators that produced it."""

    def with_plan_check(write):
        def check_and_write(writer, *args, **kwargs):
            assert_no_forbidden_operators(writer._df)
            write(writer, *args, **kwargs)

        return check_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, name, with_plan_check(getattr(DataFrameWriter, name))
            )
        yield


def check_job(spark, folder, name):
    """Run a job, compare it with its reference SQL, check its plan, and return the row count."""
    result = JOBS[name](spark, folder)
    expected = run_sql(load_statement(name), folder)
    assert_same_rows(result, expected)
    assert_no_forbidden_operators(result)
    return expected.num_rows


def test_detects_cross_join_in_write_plan(spark, warehouse):
    for write in (materialise, warehouse.table("pairs").publish):
        with pytest.raises(AssertionError, match="BroadcastNestedLoopJoin"):
            write(spark.range(2).crossJoin(spark.range(2).toDF("other")))
