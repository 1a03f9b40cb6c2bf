"""Convert postcodes to two standard forms and extract their outward codes and sectors.

The *normalized* form keeps the source spacing and only trims and collapses whitespace. The *formatted*
form rebuilds the spacing, for sources that omit or misplace the space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    instr,
    left,
    lit,
    regexp_substr,
    right,
    substring_index,
    upper,
    when,
)

from wattscreen.functions.text import remove_white_space, squeeze

# Postcode column value that marks an outward code's subtotal row in the yearly files.
SUBTOTAL_LABEL = "ALL POSTCODES"
# An outward code followed by the first digit of the inward code.
SECTOR_PATTERN = r"\A[A-Z]{1,2}[0-9][A-Z0-9]? ?[0-9]"
_CLEAN_POSTCODE_PATTERN = r"\A[0-Z]++ [0-Z]++\z"


def normalize_postcode(raw_postcode: Column) -> Column:
    """Uppercase, trim and collapse whitespace: ``' ab10   1au '`` becomes ``'AB10 1AU'``."""
    return when(raw_postcode.rlike(_CLEAN_POSTCODE_PATTERN), raw_postcode).otherwise(
        upper(squeeze(raw_postcode))
    )


def extract_normalized_sector(postcode: Column | str) -> Column:
    """Extract the sector prefix from a normalized postcode, or null if there is no match."""
    return regexp_substr(postcode, lit(SECTOR_PATTERN))


def is_postcode_entry(postcode: Column) -> Column:
    """Check that a normalized value is a panel entry, not a blank or a subtotal label. Preserves nulls."""
    return ~postcode.isin("", SUBTOTAL_LABEL)


def format_postcode(raw_postcode: Column | str) -> Column:
    """Uppercase and remove whitespace. If five or more characters remain, insert a space before the last three."""
    compact = upper(remove_white_space(raw_postcode))
    length = F.length(compact)
    formatted = concat(left(compact, length - 3), lit(" "), right(compact, lit(3)))
    return when(length >= 5, formatted).otherwise(compact)


def extract_formatted_outward(postcode: Column | str) -> Column:
    """Extract the outward code from a formatted postcode, or the whole value if it has no space."""
    return substring_index(postcode, " ", 1)


def extract_formatted_sector(postcode: Column | str) -> Column:
    """Extract the sector from a formatted postcode, or the whole value if it has no space."""
    space_pos = instr(postcode, " ")
    return left(
        postcode, when(space_pos > 0, space_pos + 1).otherwise(F.length(postcode))
    )
