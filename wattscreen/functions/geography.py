"""Name lookups for official country and region codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_element_at

from wattscreen.functions.arithmetic import literal_map

ENGLAND = "E92000001"
ENGLAND_LOOKUP = "ENGLAND_LOOKUP"
UNMATCHED = "UNMATCHED"

# Official codes for the four UK countries, plus a sentinel for postcodes with no country code.
COUNTRY_NAMES = {
    ENGLAND: "England",
    "S92000003": "Scotland",
    "W92000004": "Wales",
    "N92000002": "Northern Ireland",
    UNMATCHED: "Unmatched",
}

# Official codes for the nine English regions.
REGION_NAMES = {
    "E12000001": "North East",
    "E12000002": "North West",
    "E12000003": "Yorkshire and The Humber",
    "E12000004": "East Midlands",
    "E12000005": "West Midlands",
    "E12000006": "East of England",
    "E12000007": "London",
    "E12000008": "South East",
    "E12000009": "South West",
}


def lookup_name(
    code: Column | str, names_by_code: Mapping[str, str], default: str
) -> Column:
    """Look up the name for a code, returning ``default`` for null or unknown codes."""
    return coalesce(try_element_at(literal_map(names_by_code), code), lit(default))


def country_name(code: Column | str) -> Column:
    """Return the country name for a code, defaulting to ``Other``."""
    return lookup_name(code, COUNTRY_NAMES, "Other")


def region_name(code: Column | str) -> Column:
    """Return the English region name for a code, defaulting to ``Unknown``."""
    return lookup_name(code, REGION_NAMES, "Unknown")
