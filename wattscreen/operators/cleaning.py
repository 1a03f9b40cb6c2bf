"""Convert raw string tables to typed tables. Duplicates and implausible values are kept for auditing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from wattscreen.functions import postcodes
from wattscreen.functions.geography import ENGLAND
from wattscreen.functions.text import (
    with_pushdown_barrier,
    strip_to_null,
    to_code,
    to_number,
    to_whole_number,
)


def standardise_consumption(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Map all raw rows, including subtotals and blank postcodes, to the panel schema plus the ``keep`` columns."""
    return raw_df.withColumn(
        "postcode",
        with_pushdown_barrier(postcodes.normalize_postcode(raw_df["postcode"])),
    ).select(
        "postcode",
        raw_df["file_year"].cast("int").alias("year"),
        to_code(raw_df["outcode"]).alias("outward"),
        postcodes.extract_normalized_sector("postcode").alias("sector"),
        *_typed_measures(raw_df),
        *keep,
    )


def clean_consumption(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Build the panel from standardised postcode-level rows. Supports batch and streaming DataFrames."""
    return standardise_consumption(raw_df, keep).filter(
        postcodes.is_postcode_entry(col("postcode"))
    )


def clean_consumption_with_normalised_postcodes(
    raw_df: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the panel from files with unreliable spacing, deriving area levels from the formatted postcode.

    Subtotals are filtered out first, because formatting would corrupt their label.
    """
    postcode_df = raw_df.filter(
        postcodes.is_postcode_entry(postcodes.normalize_postcode(raw_df["postcode"]))
    )
    return postcode_df.withColumn(
        "postcode", with_pushdown_barrier(postcodes.format_postcode("postcode"))
    ).select(
        *keep,
        "postcode",
        raw_df["file_year"].alias("year"),
        postcodes.extract_formatted_outward("postcode").alias("outward"),
        postcodes.extract_formatted_sector("postcode").alias("sector"),
        *_typed_measures(raw_df),
    )


def clean_directory(raw_df: DataFrame) -> DataFrame:
    """Build the postcode lookup. ``in_england`` is true when both the country and LSOA codes are English."""
    column_mapping = {
        "lsoa11": "lsoa11cd",
        "ctry": "ctrycd",
        "oslaua": "ladcd",
        "rgn": "rgncd",
        "doterm": "termination_date",
    }
    lookup_df = raw_df.select(
        with_pushdown_barrier(postcodes.normalize_postcode(raw_df["pcds"])).alias(
            "postcode"
        ),
        *(
            strip_to_null(raw_df[source]).alias(target)
            for source, target in column_mapping.items()
        ),
    )
    in_england = expr(
        f"coalesce(ctrycd = '{ENGLAND}' AND startswith(lsoa11cd, 'E'), false)"
    )
    return lookup_df.filter("postcode != ''").withColumn("in_england", in_england)


def clean_deprivation(raw_df: DataFrame) -> DataFrame:
    """Build the typed deprivation lookup, with one output row per input row."""
    return raw_df.select(
        to_code(raw_df["lsoa_code"]).alias("lsoa11cd"),
        to_code(raw_df["lad_code"]).alias("ladcd"),
        strip_to_null(raw_df["lad_name"]).alias("local_authority_name"),
        *_typed_deprivation(raw_df),
    )


def clean_directory_extract(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the formatted postcode and LSOA code from a postcode directory."""
    postcode = with_pushdown_barrier(postcodes.format_postcode("pcds"))
    return raw_df.select(
        *keep, postcode.alias("postcode"), to_code(raw_df["lsoa11"]).alias("lsoa11cd")
    )


def clean_deprivation_extract(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the LSOA code, score, rank and decile from a deprivation file."""
    return raw_df.select(
        *keep,
        to_code(raw_df["lsoa_code"]).alias("lsoa11cd"),
        *_typed_deprivation(raw_df),
    )


def postcode_variants(raw_df: DataFrame) -> DataFrame:
    """Return each distinct raw panel postcode with its normalised and formatted forms and their area levels."""
    variants_df = raw_df.groupBy(col("postcode").alias("raw_postcode")).agg(
        count("*").alias("row_count")
    )
    raw_postcode = col("raw_postcode")
    standardised_df = variants_df.withColumns(
        {
            "collapsed": postcodes.normalize_postcode(raw_postcode),
            "respaced": postcodes.format_postcode(raw_postcode),
        }
    )
    return standardised_df.filter(postcodes.is_postcode_entry(col("collapsed"))).select(
        "raw_postcode",
        "row_count",
        "collapsed",
        postcodes.extract_normalized_sector("collapsed").alias("collapsed_sector"),
        "respaced",
        postcodes.extract_formatted_outward("respaced").alias("respaced_outward"),
        postcodes.extract_formatted_sector("respaced").alias("respaced_sector"),
        (col("collapsed") == col("respaced")).alias("forms_agree"),
    )


def _typed_measures(raw_df: DataFrame) -> list[Column]:
    """Parse the four panel measures from the raw consumption columns."""
    return [
        to_whole_number(raw_df["num_meters"]).alias("meters"),
        to_number(raw_df["total_cons_kwh"]).alias("total_kwh"),
        to_number(raw_df["mean_cons_kwh"]).alias("mean_kwh"),
        to_number(raw_df["median_cons_kwh"]).alias("median_kwh"),
    ]


def _typed_deprivation(raw_df: DataFrame) -> list[Column]:
    """Parse the deprivation score, rank and decile from the raw columns of the same names."""
    return [
        to_number(raw_df["imd_score"]).alias("imd_score"),
        to_whole_number(raw_df["imd_rank"], "int").alias("imd_rank"),
        to_whole_number(raw_df["imd_decile"], "int").alias("imd_decile"),
    ]
