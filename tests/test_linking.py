"""Tests for joining panels to their lookup tables."""

from tests.support import get_physical_plan, collect_sorted_rows, table
from wattscreen.operators.linking import link_all_countries

PANEL_SCHEMA = (
    "sender int, postcode string, year int, outward string, sector string, meters bigint, total_kwh double,"
    " mean_kwh double, median_kwh double"
)
DIRECTORY_SCHEMA = "sender int, postcode string, lsoa11cd string"
DEPRIVATION_SCHEMA = (
    "sender int, lsoa11cd string, imd_score double, imd_rank int, imd_decile int"
)


def test_per_sender_lookups_are_not_broadcast(spark):
    panel = table(
        spark,
        PANEL_SCHEMA,
        [
            (sender, "A1 1AA", 2024, "A1", "A1 1", 1, 1.0, 1.0, 1.0)
            for sender in (1, 2, 3)
        ],
    )
    directory = table(
        spark, DIRECTORY_SCHEMA, [(1, "A1 1AA", "E1"), (2, "A1 1AA", "E1")]
    )
    deprivation = table(
        spark, DEPRIVATION_SCHEMA, [(1, "E1", 1.0, 1, 4), (2, "E1", 1.0, 1, 7)]
    )
    linked = link_all_countries(panel, directory, deprivation, ["sender"])
    assert collect_sorted_rows(linked, "sender", "imd_decile") == [
        (1, 4),
        (2, 7),
        (3, None),
    ]
    assert "Broadcast" not in get_physical_plan(linked)
