import re

import numpy as np
import pytest

from tests.raw_data import consumption
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)
from wattscreen.operators import features, linking, profiling, reconciliation
from wattscreen.operators.cleaning import (
    clean_consumption,
    clean_deprivation,
    clean_directory,
)
from wattscreen.operators.grouping import deduplicate_by_key, drop_conflicts
from wattscreen.operators.joins import salted_join
from wattscreen.plans.views import Views
from wattscreen.schema import PANEL_KEY, PANEL_YEARS
from wattscreen.sources.raw import DEPRIVATION, DIRECTORY, ELECTRICITY

POSTCODE = "Q1 1AA"
DIRECTORY_ROW = (POSTCODE, "E01990001", "E92000001", "E06990009", "E12000001", "")
DEPRIVATION_ROW = ("E01990001", "E06990001", "Ashby", "30.5", "7", "2")


def make_cleaned_tables(
    spark, rows, entries=(DIRECTORY_ROW,), deprivation_rows=(DEPRIVATION_ROW,)
):
    return (
        clean_consumption(table(spark, ELECTRICITY.schema, rows)),
        clean_directory(table(spark, DIRECTORY.schema, entries)),
        clean_deprivation(table(spark, DEPRIVATION.schema, deprivation_rows)),
    )


def make_consumption_history(years=PANEL_YEARS):
    return [consumption(POSTCODE, year, year - 2000) for year in years]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (make_consumption_history(), [2021, 2022, 2023, 2024]),
        (make_consumption_history() * 3, [2021, 2022, 2023, 2024]),
        (make_consumption_history([2019, 2020, 2022, 2023, 2024]), [2024]),
        ([*make_consumption_history(), consumption(POSTCODE, 2021, 999)], [2024]),
        (
            [
                *make_consumption_history([2019, 2020, 2022, 2023, 2024]),
                consumption(POSTCODE, 2021, 21, meters=0),
            ],
            [2021, 2024],
        ),
        (make_consumption_history([2017, 2018, 2019, 2023, 2024, 2025]), []),
    ],
    ids=["whole", "copies", "gap", "conflict", "no meters", "outside the study"],
)
def test_target_year_requires_two_positive_non_conflicting_prior_years(
    spark, rows, expected
):
    features_df = features.build_forecast_features(
        linking.england_postcode_years(*make_cleaned_tables(spark, rows))
    )
    assert collect_sorted_rows(
        features_df, "target_year", "lag1_total_kwh", "lag2_total_kwh", "ladcd"
    ) == [(year, year - 2001, year - 2002, "E06990001") for year in expected]


def test_positional_lags_span_year_gaps_but_not_null_totals(spark):
    rows = [
        *make_consumption_history([2019, 2020, 2022, 2024]),
        consumption(POSTCODE, 2023, None),
    ]
    lags = features.positional_lags(
        linking.all_postcode_years(*make_cleaned_tables(spark, rows, entries=[]))
    )
    assert collect_sorted_rows(
        lags, "year", "lag1_total", "lag2_total", "imd_decile"
    ) == [(2020, 19, None, 5), (2022, 20, 19, 5)]


@pytest.mark.parametrize(
    ("reduce_first", "link"),
    [
        (linking.england_postcode_years, linking.link_england),
        (linking.all_postcode_years, linking.link_all_countries),
    ],
)
def test_deduplicating_before_or_after_join_is_equivalent(
    spark, odd_dir, reduce_first, link
):
    tables = Views(spark, odd_dir).panel_and_lookups()
    after = deduplicate_by_key(link(*tables), PANEL_KEY)
    before = reduce_first(*tables).select(*after.columns)
    assert_same_rows(drop_conflicts(before), drop_conflicts(after))
    assert (
        collect_sorted_rows(before.where("conflicting"), *PANEL_KEY)
        == collect_sorted_rows(after.where("conflicting"), *PANEL_KEY)
        != []
    )


def test_stage_counts_include_duplicates_without_join_fanout(spark):
    copies = 5000
    tables = make_cleaned_tables(
        spark,
        make_consumption_history() * copies,
        [DIRECTORY_ROW] * copies,
        [DEPRIVATION_ROW] * copies,
    )
    features_df = features.build_forecast_features(
        linking.england_postcode_years(*tables)
    )
    counts = reconciliation.stage_counts(
        table(spark, ELECTRICITY.schema, make_consumption_history() * copies),
        *tables,
        features_df,
    )
    assert collect_sorted_rows(
        counts.where("period = 'Overall'"), "england_rows", "feature_rows"
    ) == [(6 * copies**3, 4)]


def test_box_stats_weight_duplicates_without_join_fanout(spark):
    rows = [consumption(f"Q2 {i}AA", 2024, 10 * i**2) for i in range(1, 9)]
    entries = [
        (row[1], *DIRECTORY_ROW[1:])
        for copies, row in enumerate(rows, 1)
        for _ in range(copies)
    ]

    def collect_box_stats(*tables):
        weighted_df = linking.link_deciles_with_counts(
            *make_cleaned_tables(spark, *tables)
        )
        stats_df = profiling.box_stats(weighted_df, "mean_kwh", ["imd_decile"])
        return collect_sorted_rows(
            stats_df, "records", "q1", "median", "q3", "outliers"
        )

    quartiles = np.quantile(
        np.repeat(np.arange(1, 9) ** 2, range(1, 9)), [0.25, 0.5, 0.75]
    )
    assert collect_box_stats(rows, entries) == [(36, *quartiles, 0)]
    skewed_inputs = (
        [*rows, *make_consumption_history([2024]) * 5000],
        [*entries, *[DIRECTORY_ROW] * 5000],
        [DEPRIVATION_ROW] * 5000,
    )
    assert collect_box_stats(*skewed_inputs) == [
        (5000**3 + 36 * 5000, 2.4, 2.4, 2.4, 36 * 5000)
    ]


def test_join_spreads_skewed_directory_postcode_across_partitions(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    rows = [
        consumption(POSTCODE, 2024, 5),
        *(consumption(f"Q2 {i}", 2024, 5) for i in range(999)),
    ]
    panel, directory, deprivation = make_cleaned_tables(
        spark, rows, [DIRECTORY_ROW] * 9000
    )
    linked = linking.link_all_countries(panel, directory.repartition(32), deprivation)
    partition_ids = linked.selectExpr("spark_partition_id() AS task").toPandas()["task"]
    assert (
        len(partition_ids) == 9999
        and partition_ids.value_counts(normalize=True).max() < 0.4
    )


@pytest.mark.parametrize(
    "link",
    [linking.link_england, linking.link_england_counted, linking.link_all_countries],
)
def test_join_spreads_skewed_panel_postcode_across_partitions(spark, set_conf, link):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    panel, *lookups = make_cleaned_tables(
        spark, [consumption(POSTCODE, 2024, 5)] * 9000
    )
    linked = (
        link(panel.repartition(32), *lookups)
        .selectExpr("spark_partition_id() AS task")
        .toPandas()
    )
    assert len(linked) == 9000
    assert linked["task"].value_counts(normalize=True).max() < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = (
        ["hot"] * 300
        + ["hot, unknown"] * 300
        + [None] * 300
        + [str(i) for i in range(100)]
    )
    df = table(
        spark, "key string, place int", [(key, i % 7) for i, key in enumerate(keys)]
    )
    lookup = table(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 1), ("hot", 2), (None, 3), ("5", 4), ("x", 5)],
    )
    for lookup_has_duplicates in {False, how == "left"}:
        salted = salted_join(df, lookup, ["key"], how, lookup_has_duplicates)
        assert collect_sorted_rows(salted) == collect_sorted_rows(
            df.join(lookup, "key", how)
        )


@pytest.mark.parametrize("build", [Views.features, Views.positional_lags])
def test_features_shuffle_the_panel_once(spark, odd_dir, build):
    plan_above_scan = re.split(
        r"FileScan parquet \[outcode", get_physical_plan(build(Views(spark, odd_dir)))
    )[0]
    assert "FileScan" not in plan_above_scan and plan_above_scan.count("Exchange") == 1


def test_scans_push_down_year_filter_and_prune_columns(spark, odd_dir, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})
    views = Views(spark, odd_dir)
    plan = get_physical_plan(views.features([2024]))
    assert "PushedFilters: [In(file_year, [2022,2023,2024])" in plan
    assert (
        "ReadSchema: struct<pcds:string,lsoa11:string,ctry:string,rgn:string>" in plan
    )
    assert (
        "ReadSchema: struct<postcode:string,mean_cons_kwh:string>"
        in get_physical_plan(views.panel.select("mean_kwh"))
    )
