"""Categorical encoding and numeric scaling, fitted on training data and then applied unchanged."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from wattscreen.errors import DataCheckError
from wattscreen.functions.arithmetic import stddev_or_null
from wattscreen.models.folds import Fold
from wattscreen.runtime.session import run_concurrently

# Categories are collected to the driver and sent to every task, where their indices are stored in 16 bits.
MAX_CATEGORY_VALUES = 2**16 - 1
CATEGORY_INDEX_COLUMNS = {"rgncd": "region_slot", "ladcd": "district_slot"}


@dataclass(frozen=True)
class Categories:
    """The distinct training values of each categorical feature, sorted by code point."""

    values: Mapping[str, Sequence[str]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, columns: Sequence[str], limit: int | None = None
    ) -> "Categories":
        """Collect the categories, raising if their total count exceeds ``limit`` (default ``MAX_CATEGORY_VALUES``)."""
        limit = limit or MAX_CATEGORY_VALUES
        if not columns:
            return cls({})
        distinct_rows = (
            train_df.unpivot([], list(columns), "name", "value")
            .distinct()
            .take(limit + 1)
        )
        if len(distinct_rows) > limit:
            raise DataCheckError(
                f"{', '.join(columns)} have more than {limit} values to encode"
            )
        return cls(
            {
                name: sorted(value for column, value in distinct_rows if column == name)
                for name in columns
            }
        )

    @property
    def sizes(self) -> tuple[int, ...]:
        """The cardinality of each feature."""
        return tuple(map(len, self.values.values()))

    @property
    def slot_columns(self) -> list[str]:
        """The names of the index columns that ``with_slots`` adds."""
        return [f"{name}_slot" for name in self.values]

    def with_slots(self, df: DataFrame) -> DataFrame:
        """Add a zero-based category index for each feature. Values unseen in training get the next unused index."""
        for (name, labels), index_col in zip(self.values.items(), self.slot_columns):
            df = StringIndexerModel.from_labels(
                list(labels), name, index_col, handleInvalid="keep"
            ).transform(df)
        return df


@dataclass(frozen=True)
class Scaling:
    """Each numeric column's training mean and population standard deviation (``None`` for a constant column)."""

    moments: Mapping[str, tuple[float, float | None]]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Compute the moments directly, because MLlib's ``StandardScaler`` uses the sample standard deviation."""
        long_df = train_df.unpivot([], list(columns), "name", "value")
        stats = (
            long_df.groupBy("name")
            .agg(avg("value"), stddev_or_null("value"), F.min("value"))
            .take(len(columns))
        )
        return cls(
            {
                name: (mean if stddev else min_value, stddev)
                for name, mean, stddev, min_value in stats
            }
        )

    def deviation(self, name: str) -> float | None:
        """Return the column's population standard deviation in the training data."""
        return self.moments[name][1]

    def with_zscores(self, df: DataFrame) -> DataFrame:
        """Add a ``z_<name>`` z-score for every column. Columns constant in training are centred but not scaled."""
        return df.selectExpr(
            "*",
            *(
                f"({name} - {float(mean)!r}D) / {stddev or 1.0!r}D AS z_{name}"
                for name, (mean, stddev) in self.moments.items()
            ),
        )


def design_table(fold: Fold) -> DataFrame:
    """Return a fold's design matrix in readable form: z-scores, active one-hot indices and the vector width."""
    inputs = fold.inputs
    scaling, categories = run_concurrently(
        fold.rows.sparkSession,
        lambda: Scaling.fit(fold.train, inputs.numeric),
        lambda: Categories.fit(fold.train, inputs.categorical),
    )
    return categories.with_slots(scaling.with_zscores(fold.labelled)).selectExpr(
        "test_year",
        "role",
        "postcode",
        inputs.period,
        *(f"z_{name}" for name in inputs.numeric),
        *(
            f"nullif(int({index_col}), {cardinality}) AS {CATEGORY_INDEX_COLUMNS.get(name, index_col)}"
            for name, index_col, cardinality in zip(
                inputs.categorical, categories.slot_columns, categories.sizes
            )
        ),
        f"{len(inputs.numeric) + sum(categories.sizes)} AS vector_width",
    )
