"""Validation checks that fail the job, unlike the report-only audits in ``quality``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wattscreen.errors import DataCheckError, MissingInputError

MAX_EXAMPLE_ROWS = 3


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Select the required columns, or raise ``MissingInputError`` listing all that are missing."""
    columns = list(columns)
    existing_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in existing_columns]
    if missing_columns:
        raise MissingInputError(
            f"{table_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df.select(*columns)


def require_no_violations(df: DataFrame, is_violation: Column, message: str) -> None:
    """Raise ``DataCheckError`` with example rows if any row matches ``is_violation``."""
    example_rows = df.filter(is_violation).take(MAX_EXAMPLE_ROWS)
    if example_rows:
        raise DataCheckError(
            f"{message}, for example {[row.asDict() for row in example_rows]}"
        )


def require_unique(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise ``DataCheckError`` if there are duplicate keys."""
    require_no_violations(
        df.groupBy(*key).count(),
        col("count") > 1,
        f"{table_name} repeats a key ({', '.join(key)})",
    )
