"""Reader for a folder of raw CSV files: yearly consumption, the postcode directory and deprivation data."""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattscreen.errors import MissingInputError
from wattscreen.functions.headers import (
    CONSUMPTION_HEADERS,
    CONSUMPTION_NAME_WORD,
    DEPRIVATION_HEADERS,
    DEPRIVATION_NAME_WORDS,
    DIRECTORY_HEADERS,
    DIRECTORY_NAME_WORDS,
    HeaderRules,
)
from wattscreen.operators.grouping import union_all
from wattscreen.runtime.files import FileEntry, Location
from wattscreen.runtime.scratch import create_literal_df
from wattscreen.runtime.session import map_concurrently
from wattscreen.schema import PANEL_YEARS
from wattscreen.sources.raw import RawInputs

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_YEAR_PATTERN = re.compile(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")
_GLOB_CHARACTERS = re.compile(r"[\[\]{}*?\\]")


@dataclass(frozen=True)
class CsvFolder:
    """A folder of CSV files, discovered recursively by file name, with columns resolved from their headers.

    ``options`` are passed to Spark's CSV reader, e.g. ``sep``, ``encoding``, or ``multiLine`` for values
    with embedded newlines (which makes files non-splittable). Each of ``required_years`` must have a
    consumption file; files for other years are also read.
    """

    spark: SparkSession
    path: str
    options: Mapping[str, str] | None = None
    required_years: Sequence[int] = PANEL_YEARS

    @cached_property
    def files(self) -> list[FileEntry]:
        """All CSV files, sorted by path."""
        return sorted(Location(self.spark, self.path).walk(".csv"))

    @cached_property
    def years(self) -> list[int]:
        """The required years plus the first year found in each consumption file name."""
        names = (
            file.name
            for file in self.files
            if CONSUMPTION_NAME_WORD in file.name.lower()
        )
        years = {
            *self.required_years,
            *(int(match[0]) for match in map(_YEAR_PATTERN.search, names) if match),
        }
        if not years:
            raise MissingInputError(
                f"no CSV file has {CONSUMPTION_NAME_WORD!r} and a year in its name"
            )
        return sorted(years)

    def read(
        self,
        keywords: Sequence[str],
        rules: HeaderRules,
        required: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the fields in ``rules`` as strings from the first file whose name contains all ``keywords``.

        Only the header is read eagerly. All fields are required by default; missing optional fields are null.
        """
        path = self._first_named(keywords)
        headers = self._open(path).columns
        headers_df = create_literal_df(
            self.spark, [(headers,)], "headers array<string>"
        )
        positions = (
            headers_df.withColumns(rules.positions(col("headers")))
            .drop("headers")
            .first()
            .asDict()
        )
        if missing := [
            field for field in required or positions if positions[field] is None
        ]:
            raise MissingInputError(
                f"{path} lacks required columns: {', '.join(missing)}"
            )
        schema = ", ".join(
            f"field_{position} string" for position in range(1, len(headers) + 1)
        )
        exprs = (
            f"{f'field_{pos}' if pos else 'string(NULL)'} AS {field}"
            for field, pos in positions.items()
        )
        return self._open(path, schema).selectExpr(*exprs)

    def consumption(
        self, year: int, required: Collection[str] | None = None
    ) -> DataFrame:
        """Read one year's consumption file into the raw table schema. Source headers vary by year."""
        df = self.read(
            [CONSUMPTION_NAME_WORD, str(year)], CONSUMPTION_HEADERS, required
        )
        return df.withColumn("file_year", lit(year))

    def yearly_headers(self) -> DataFrame:
        """Return one row per year with the headers of that year's consumption file."""

        def read_headers(year: int) -> tuple[int, list[str]]:
            return (
                year,
                self._open(
                    self._first_named([CONSUMPTION_NAME_WORD, str(year)])
                ).columns,
            )

        rows = map_concurrently(self.spark, read_headers, self.years)
        return create_literal_df(self.spark, rows, "year int, headers array<string>")

    def raw_inputs(self) -> RawInputs:
        """Read all inputs for a screening run, reporting every missing file and column in a single error."""

        def try_read(reader: Callable[[], DataFrame]) -> DataFrame | MissingInputError:
            try:
                return reader()
            except MissingInputError as error:
                return error

        fingerprints = [
            Location(self.spark, file.path).fingerprint() for file in self.files
        ]
        readers = [
            partial(self.read, DIRECTORY_NAME_WORDS, DIRECTORY_HEADERS),
            partial(self.read, DEPRIVATION_NAME_WORDS, DEPRIVATION_HEADERS),
            *(partial(self.consumption, year) for year in self.years),
        ]
        results = map_concurrently(self.spark, try_read, readers)
        if errors := [
            str(result) for result in results if isinstance(result, MissingInputError)
        ]:
            raise MissingInputError(f"{self.path} is incomplete: {'; '.join(errors)}")
        directory, deprivation, *yearly_dfs = results
        return RawInputs(
            union_all(yearly_dfs),
            directory,
            deprivation,
            [*fingerprints, repr(dict(self.options or {}))],
        )

    def _first_named(self, keywords: Sequence[str]) -> str:
        for file in self.files:
            if all(keyword in file.name.lower() for keyword in keywords):
                return file.path
        raise MissingInputError(
            f"no CSV file has {' and '.join(map(repr, keywords))} in its name"
        )

    def _open(self, path: str, schema: str | None = None) -> DataFrame:
        reader = self.spark.read.options(**{**CSV_DIALECT, **(self.options or {})})
        return reader.csv(_GLOB_CHARACTERS.sub(r"\\\g<0>", path), schema)
