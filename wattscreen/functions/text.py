"""String cleaning and numeric parsing expressions.

These expressions run on every raw value, and nearly all values are already clean. Each therefore tries a
cheap fast path first and falls back to the general case only for the few values that need it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    conv,
    explode,
    get,
    lit,
    md5,
    nanvl,
    nullif,
    regexp_extract_all,
    regexp_replace,
    substring,
    trim,
    when,
)

# Code points with the Unicode White_Space property. Spark's built-in trim only removes the ASCII space.
WHITE_SPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODE_POINTS))

_SPACE_PATTERN = r"\p{IsWhite_Space}"
_DECIMAL_PATTERN = rf"\A{_SPACE_PATTERN}*+([+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+){_SPACE_PATTERN}*+\z"
_CLEAN_INTEGER_PATTERN = r"\A[0-9]++\z"
_CLEAN_CODE_PATTERN = r"\A[0-Z]++\z"


def strip_to_null(text: Column) -> Column:
    """Trim Unicode whitespace from both ends and convert blank strings to null."""
    return when(_ends_in_ranges(text, ("!", "~"), ("!", "~")), text).otherwise(
        _trim_to_null(text)
    )


def squeeze(text: Column | str) -> Column:
    """Trim both ends and collapse each run of whitespace into a single space."""
    return trim(regexp_replace(text, f"{_SPACE_PATTERN}+", " "))


def remove_white_space(text: Column | str) -> Column:
    """Remove all Unicode whitespace."""
    return regexp_replace(text, f"{_SPACE_PATTERN}+", "")


def to_code(text: Column) -> Column:
    """Trim and uppercase an area code, returning null if it is blank."""
    return when(text.rlike(_CLEAN_CODE_PATTERN), text).otherwise(
        F.upper(_trim_to_null(text))
    )


def to_number(text: Column) -> Column:
    """Parse a decimal string as a finite double, returning null if it is invalid.

    A plain cast would also accept ``NaN``, ``inf`` and ``12d``, and NaN would then pass a ``> 0`` filter.
    """
    # Fast path: if the string starts with 1-9 and ends with a digit, the cast only accepts valid decimals.
    is_clean = _ends_in_ranges(text, ("1", "9"), ("0", "9"))
    value = when(is_clean, text).otherwise(_extract_decimal(text)).try_cast("double")
    # Modulo infinity leaves finite values unchanged and yields NaN if the exponent overflowed.
    return nanvl(value % float("inf"), lit(None))


def to_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse like ``to_number``, but return null unless the value is an integer that fits ``data_type``."""
    decimal_text = _extract_decimal(text)
    value = decimal_text.cast("double")
    return (
        when(text.rlike(_CLEAN_INTEGER_PATTERN), text.try_cast(data_type))
        .when(value == 0, 0)
        .when(
            value % 1 == 0, decimal_text.try_cast("decimal(20,0)").try_cast(data_type)
        )
    )


def stable_hash(text: Column | str) -> Column:
    """Return the first 60 bits of the string's MD5 hash, so that samples are reproducible in other tools."""
    return conv(substring(md5(text), 1, 15), 16, 10).cast("bigint")


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters reuse the value instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the expression once per condition,
    which repeats the string processing for a cleaned join key. Generators are never inlined.
    """
    return explode(array(value))


def _ends_in_ranges(
    text: Column, first_range: tuple[str, str], last_range: tuple[str, str]
) -> Column:
    """Check whether the first and last characters are in the given ranges. Several times cheaper than a regex."""
    lower, upper = first_range
    return (
        (text >= lower)
        & (text < chr(ord(upper) + 1))
        & substring(text, -1, 1).between(*last_range)
    )


def _trim_to_null(text: Column) -> Column:
    return nullif(btrim(text, lit(WHITE_SPACE)), lit(""))


def _extract_decimal(text: Column) -> Column:
    return get(regexp_extract_all(text, lit(_DECIMAL_PATTERN), 1), 0)
