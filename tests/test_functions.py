"""Tests for column functions. The malformed numbers and postcodes are synthetic."""

import csv
import itertools
import math
import re
from decimal import Decimal

from pyspark.sql.functions import array, col

from tests.support import collect_sorted_rows, table
from wattscreen.functions import arithmetic, geography, postcodes, text


def apply_column_function(spark, function, values, data_type="string"):
    df = table(spark, f"place int, value {data_type}", enumerate(values))
    return [
        value
        for _, value in sorted(df.select("place", function(col("value"))).collect())
    ]


def reference_parse_decimal(value):
    stripped = value.strip(text.WHITE_SPACE)
    is_decimal = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped, re.ASCII
    )
    return Decimal(stripped) if is_decimal and math.isfinite(float(stripped)) else None


def test_number_parsing_matches_reference_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for size in range(5)
        for chars in itertools.product("019.e-+dxp \xa0\x01", repeat=size)
    ]
    texts += [
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "-1e999",
        "0x1p3",
        "1,234",
        "1_0",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "9" * 400,
    ]
    numbers = [reference_parse_decimal(value) for value in texts]
    assert apply_column_function(spark, text.to_number, texts) == [
        None if number is None else float(number) for number in numbers
    ]
    fits_in_long = [
        number is not None and abs(number) < 2**63 and number == int(number)
        for number in numbers
    ]
    assert apply_column_function(spark, text.to_whole_number, texts) == [
        int(n) if ok else None for n, ok in zip(numbers, fits_in_long)
    ]


def test_integer_parsing_is_exact_up_to_type_limits(spark):
    texts = [
        "9223372036854775807",
        "9223372036854775808",
        " 9007199254740993.0",
        "-9223372036854775808",
        "1e30",
        None,
    ]
    assert apply_column_function(spark, text.to_whole_number, texts) == [
        2**63 - 1,
        None,
        2**53 + 1,
        -(2**63),
        None,
        None,
    ]
    assert apply_column_function(
        spark, lambda value: text.to_whole_number(value, "int"), ["2147483647", "3e9"]
    ) == [2**31 - 1, None]


def test_all_unicode_whitespace_is_stripped_and_collapsed(spark):
    padded = [f"{space}a{space}{space}b{space}" for space in text.WHITE_SPACE]
    assert set(apply_column_function(spark, text.squeeze, padded)) == {"a b"}
    assert apply_column_function(spark, text.strip_to_null, padded) == [
        value[1:-1] for value in padded
    ]
    assert apply_column_function(
        spark, text.to_code, [text.WHITE_SPACE, "", None, " e01\t"]
    ) == [None, None, None, "E01"]


def test_postcode_normalization_formatting_and_component_extraction(spark):
    def parse_postcode(raw):
        normalized = postcodes.normalize_postcode(raw)
        formatted = postcodes.format_postcode(raw)
        sectors = postcodes.extract_normalized_sector(
            normalized
        ), postcodes.extract_formatted_sector(formatted)
        return array(
            normalized,
            formatted,
            *sectors,
            postcodes.extract_formatted_outward(formatted),
        )

    assert apply_column_function(
        spark, parse_postcode, [" ab10   1au ", "m11ae", "???", "a b c"]
    ) == [
        ["AB10 1AU", "AB10 1AU", "AB10 1", "AB10 1", "AB10"],
        ["M11AE", "M1 1AE", "M11", "M1 1", "M1"],
        ["???", "???", None, "???", "???"],
        ["A B C", "ABC", None, "ABC", "ABC"],
    ]


def test_clamping_preserves_nulls(spark):
    values = [-1.0, 0.5, 2.0, None]
    assert apply_column_function(
        spark, lambda value: arithmetic.clamp(value, 0.0, 1.0), values, "double"
    ) == [0, 0.5, 1, None]
    assert apply_column_function(
        spark, lambda value: arithmetic.clamp_min(value, 0.0), values, "double"
    ) == [0, 0.5, 2, None]


def test_constant_column_has_null_stddev_and_correlation(spark):
    df = table(spark, "x double, y double", [(0.1, float(i)) for i in range(49)])
    aggregates = (
        arithmetic.stddev_or_null("x"),
        arithmetic.correlation("x", "y"),
        arithmetic.correlation("y", "y"),
    )
    assert collect_sorted_rows(df.agg(*aggregates)) == [(None, None, 1.0)]


def test_unmapped_region_codes_default_to_unknown(spark):
    assert apply_column_function(
        spark, geography.region_name, ["E12000007", "e12000007", None]
    ) == ["London", "Unknown", "Unknown"]
