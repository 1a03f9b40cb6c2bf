"""Study years and column groups shared across tables."""

PANEL_YEARS = (2019, 2020, 2021, 2022, 2023, 2024)
TARGET_YEARS = (2021, 2022, 2023, 2024)
CALIBRATION_YEARS = (2022, 2023)
SCORING_YEAR = 2024
TEST_YEARS = (*CALIBRATION_YEARS, SCORING_YEAR)

SEED = 42
OVERALL = "Overall"

PANEL_KEY = ("postcode", "year")
FEATURE_KEY = ("postcode", "target_year")

KWH_MEASURES = ("total_kwh", "mean_kwh", "median_kwh")
MEASURES = ("meters", *KWH_MEASURES)
PANEL_COLUMNS = (*PANEL_KEY, "outward", "sector", *MEASURES)

IMD_COLUMNS = ("imd_score", "imd_rank", "imd_decile")
AREA_COLUMNS = ("lsoa11cd", "ladcd", "local_authority_name", "rgncd", *IMD_COLUMNS)
ENGLAND_COLUMNS = (*PANEL_COLUMNS, *AREA_COLUMNS)

CONTEXT_COLUMNS = (*FEATURE_KEY, "outward", "sector", *AREA_COLUMNS)
PERCENT_CHANGE_COLUMNS = (
    "prior_total_change_percent",
    "prior_meter_change_percent",
    "prior_mean_change_percent",
)
