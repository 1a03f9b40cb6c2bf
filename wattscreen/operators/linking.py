"""Join the panel to the geography and deprivation lookups.

The two lookups are always joined to each other first, so the panel is shuffled at most once. None of
the three tables has a unique key, so there are three join variants:

* row-level, where duplicate keys fan out and hot postcodes are salted;
* *counted*, where a ``copies`` weight replaces the fan-out, for reports that only need counts;
* *postcode-year*, where each side is first deduplicated by key and the join is one-to-one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wattscreen.functions.postcodes import extract_normalized_sector
from wattscreen.operators.grouping import (
    aggregate,
    deduplicate_with_counts,
    distinct_years,
    deduplicate_by_key,
    deduplicate_postcode_years,
)
from wattscreen.operators.joins import salted_join
from wattscreen.schema import ENGLAND_COLUMNS, IMD_COLUMNS, PANEL_COLUMNS


def england_lookup(directory: DataFrame) -> DataFrame:
    """Select the directory rows and columns for the England panel. The district comes from the deprivation lookup."""
    return directory.filter("in_england").select("postcode", "lsoa11cd", "rgncd")


def link_england(
    panel: DataFrame, directory: DataFrame, deprivation: DataFrame
) -> DataFrame:
    """Build the England panel from rows that match an English directory entry and a deprivation record."""
    areas_df = england_lookup(directory).join(deprivation, "lsoa11cd")
    return salted_join(panel, areas_df, ["postcode"]).select(*ENGLAND_COLUMNS)


def link_england_counted(
    panel: DataFrame, directory: DataFrame, deprivation: DataFrame
) -> DataFrame:
    """Build the England panel with each row representing ``copies`` identical rows."""
    areas_df = deduplicate_with_counts(england_lookup(directory), "entries").join(
        deduplicate_with_counts(deprivation, "records"), "lsoa11cd"
    )
    copies = col("entries") * col("records")
    return salted_join(panel, areas_df, ["postcode"]).select(
        *ENGLAND_COLUMNS, copies.alias("copies")
    )


def link_all_countries(
    panel: DataFrame,
    directory: DataFrame,
    deprivation: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Left join the LSOA code and deprivation columns to the panel, leaving nulls where unmatched.

    The ``within`` columns are additional join keys. Hot key detection on both sides scans the inputs
    several times, so they should be materialised first.

    Per-group lookups grow with the number of groups and are so repetitive that file size is a poor estimate
    of their size in memory. They therefore use a sort-merge join and are never broadcast.
    """

    def apply_join_hint(lookup_df: DataFrame) -> DataFrame:
        return lookup_df.hint("merge") if within else lookup_df

    postcodes_df = directory.select(*within, "postcode", "lsoa11cd")
    areas_df = salted_join(
        postcodes_df, apply_join_hint(deprivation), [*within, "lsoa11cd"], "left"
    )
    joined_df = salted_join(
        panel,
        apply_join_hint(areas_df),
        [*within, "postcode"],
        "left",
        lookup_repeats=True,
    )
    return joined_df.select(*within, *PANEL_COLUMNS, "lsoa11cd", *IMD_COLUMNS)


def link_deciles_with_counts(
    panel: DataFrame, directory: DataFrame, deprivation: DataFrame
) -> DataFrame:
    """Return the rows of ``link_all_countries`` with a non-null ``imd_decile``, weighted by ``copies``."""
    postcode_counts_df = deduplicate_with_counts(
        directory.select("postcode", "lsoa11cd"), "entries"
    )
    decile_counts_df = deduplicate_with_counts(
        deprivation.select("lsoa11cd", "imd_decile").dropna(), "records"
    )
    areas_df = postcode_counts_df.join(decile_counts_df, "lsoa11cd")
    deciles_df = aggregate(
        areas_df, ["postcode", "imd_decile"], copies=expr("sum(entries * records)")
    )
    return salted_join(panel, deciles_df, ["postcode"])


def with_null_lookup_columns(panel: DataFrame) -> DataFrame:
    """Add null lookup columns so a panel without lookups matches the ``link_all_countries`` schema."""
    return panel.selectExpr(
        *PANEL_COLUMNS,
        "string(NULL) lsoa11cd",
        "double(NULL) imd_score",
        "int(NULL) imd_rank",
        "int(NULL) imd_decile"
    )


def england_postcode_years(
    panel: DataFrame,
    directory: DataFrame,
    deprivation: DataFrame,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return ``link_england`` deduplicated by postcode-year, without join fan-out. Defaults to all years."""
    return _link_postcode_years(
        panel, england_lookup(directory), deprivation, "inner", years
    )


def all_postcode_years(
    panel: DataFrame,
    directory: DataFrame,
    deprivation: DataFrame,
    years: Sequence[int] | None = None,
) -> DataFrame:
    """Return ``link_all_countries`` deduplicated by postcode-year, without join fan-out. Defaults to all years."""
    postcodes_df = directory.select("postcode", "lsoa11cd")
    return _link_postcode_years(
        panel, postcodes_df, deprivation.select("lsoa11cd", *IMD_COLUMNS), "left", years
    )


def _link_postcode_years(
    panel: DataFrame,
    postcodes_df: DataFrame,
    deprivation: DataFrame,
    how: str,
    years: Sequence[int] | None,
) -> DataFrame:
    """Deduplicate each side, then join. A postcode-year conflicts exactly when its panel rows or its areas do.

    Both sides of the final join grow with the postcode count, so it is a sort-merge join. The join and downstream lag
    windows reuse the panel's single shuffle on postcode. The sector is derived afterwards to avoid shuffling it.
    """
    areas_df = postcodes_df.join(
        deduplicate_by_key(deprivation, ["lsoa11cd"]), "lsoa11cd", how
    )
    areas_df = deduplicate_by_key(areas_df, ["postcode"]).withColumnsRenamed(
        {"copies": "links", "conflicting": "several_areas"}
    )
    deduplicated_df = deduplicate_postcode_years(
        panel.drop("sector"), distinct_years(panel) if years is None else years
    )
    joined_df = deduplicated_df.join(areas_df.hint("merge"), "postcode", how)
    derived_columns = {
        "sector": extract_normalized_sector("postcode"),
        "copies": expr("copies * coalesce(links, 1)"),
        "conflicting": expr("conflicting OR several_areas IS TRUE"),
    }
    return joined_df.withColumns(derived_columns).drop("links", "several_areas")
