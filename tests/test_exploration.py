"""Edge cases for audits, summaries, estimates and samples that the end-to-end job tests do not cover."""

import hashlib
import math
import re

import numpy as np
import pytest

from tests.support import data_dir, get_physical_plan, collect_sorted_rows, table
from wattscreen.operators import profiling, quality, reconciliation


def md5_to_int(text):
    return int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def test_audit_counts_invalid_model_inputs(spark):
    df = table(
        spark,
        "postcode string, target_year int, target_total_kwh double, baseline_prediction_kwh double, "
        "x double, kind string",
        [
            ("A", 1, 1, 1, 1, "k"),
            ("A", 2, 0, 1, math.inf, "k"),
            ("A", 2, 1, math.nan, None, None),
        ],
    )
    assert collect_sorted_rows(quality.audit_model_inputs(df, ["x", "kind"])) == [
        (1, 1, 0, 0, 0, 0, 0, True),
        (2, 2, 2, 1, 2, 1, 1, False),
    ]


def test_stored_input_audit_matches_default_and_shuffles_only_keys(spark):
    df = table(
        spark,
        "postcode string, target_year int, target_total_kwh double, baseline_prediction_kwh double, x double",
        [
            ("A", 1, 1, 1, 1),
            ("A", 2, 0, 1, math.inf),
            ("A", 2, 1, None, 1),
            (None, 2, 1, 1, 1),
            ("B", None, 1, 1, 1),
        ],
    )
    default_audit = quality.audit_model_inputs(df, ["x"])
    stored_audit = quality.audit_model_inputs(df, ["x"], stored=True)
    postcode_aggregates = re.findall(
        r"Aggregate\(keys=\[[^]]*postcode[^]]*\], functions=\[(.)",
        get_physical_plan(stored_audit),
    )
    assert set(postcode_aggregates) == {"]"}
    assert stored_audit.schema == default_audit.schema and collect_sorted_rows(
        stored_audit
    ) == collect_sorted_rows(default_audit)


def test_round_trip_reconciliation_counts_missing_and_changed_rows(spark):
    written = table(spark, "name string", [("a",), ("a",), (None,), ("b",)])
    assert collect_sorted_rows(
        reconciliation.reconcile_round_trip(
            written, table(spark, "name string", [("a",), (None,), ("B",)])
        )
    ) == [(3, 1, 2)]


def test_histograms_keep_empty_bins_and_use_one_bin_for_constant_columns(spark):
    df = table(
        spark,
        "spread double, constant double, absent double",
        [(0, 7, None), (0.5, 7, None), (3, 7, None)],
    )
    assert collect_sorted_rows(
        profiling.histograms(df, {"spread": 3, "constant": 3, "absent": 3})
    ) == [
        ("constant", 1, 7, 7, 3),
        ("spread", 1, 0, 1, 2),
        ("spread", 2, 1, 2, 0),
        ("spread", 3, 2, 3, 1),
    ]


def test_box_plot_whiskers_never_end_inside_iqr(spark):
    df = table(spark, "side int, value double", [(1, 0), (1, 0), (1, 0), (1, 100)])
    assert collect_sorted_rows(profiling.box_stats(df, "value", ["side"])) == [
        (1, 4, 0, 0, 0, 25, 25, 1)
    ]


def test_distinct_estimates_ignore_duplicates_and_partitioning(spark):
    code_exprs = (
        f"string(id) AS {name}"
        for name in ("postcode", "sector", "outward", "lsoa11cd")
    )
    df = spark.range(120_000).selectExpr(
        "int(id % 2) AS year", "1L AS copies", *code_exprs
    )
    baseline, with_duplicates = map(
        profiling.estimate_distinct_areas, (df, df.union(df).repartition(5))
    )
    assert collect_sorted_rows(baseline.drop("row_count")) == collect_sorted_rows(
        with_duplicates.drop("row_count")
    )
