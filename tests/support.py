"""Helpers for building small inputs and comparing results."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wattscreen.runtime.scratch import create_literal_df
from wattscreen.sources.raw import (
    DELIVERED_FILES,
    DEPRIVATION,
    DIRECTORY,
    ELECTRICITY,
    REVISIONS,
)

# Disable auto-broadcast and lower the AQE skew thresholds so Spark plans test-sized joins like large ones.
SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_cases_concurrently(
    request, test_func: Callable, run_case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case(name)`` to a thread pool for each selected test case and yield the futures by name.

    For use in fixtures. Spark planning and scheduling dominate on small tables, so serial runs leave cores idle.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_case, name) for name in names}
    pool.shutdown(cancel_futures=True)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``folder``."""
    with duckdb.connect() as connection:
        for raw_table in (
            ELECTRICITY,
            DIRECTORY,
            DEPRIVATION,
            REVISIONS,
            DELIVERED_FILES,
        ):
            if Path(raw_table.path(folder)).exists():
                connection.read_parquet(raw_table.path(folder)).create_view(
                    raw_table.name
                )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    tables = [
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    ]
    actual_types, expected_types = (
        [(field.name, field.type) for field in data.schema] for data in tables
    )
    assert actual_types == expected_types, f"{actual_types} != {expected_types}"
    pd.testing.assert_frame_equal(
        *map(_to_sorted_frame, tables),
        check_exact=False,
        rtol=tolerance,
        atol=tolerance,
    )


def _to_sorted_frame(rows: pa.Table) -> pd.DataFrame:
    float_names = [
        field.name for field in rows.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = {
        name: rows[name].cast(pa.string())
        for name in rows.column_names
        if name not in float_names
    }
    frame = pa.table(
        {**exact_columns, **{name: rows[name] for name in float_names}}
    ).to_pandas()
    return frame.loc[frame.round(5).sort_values(list(frame.columns)).index].reset_index(
        drop=True
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame with several partitions to exercise merging of partial results."""
    return create_literal_df(spark, rows, schema).repartition(3)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``df.collect()``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def conformal_margin(rows: pd.DataFrame) -> float:
    """Compute the 90% conformal margin of a forecast table with NumPy."""
    errors = np.sort(
        (rows["actual_kwh"] - rows["prediction_kwh"]).abs()
        / rows["prediction_kwh"].clip(lower=1)
    )
    return np.quantile(
        errors,
        min(1, np.ceil((len(errors) + 1) * 9 / 10) / len(errors)),
        method="higher",
    )
