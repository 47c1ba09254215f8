"""Strict parsers for string columns in exports. Invalid values become null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from metricloom.functions.columns import ColumnOrName, as_column

# Spark's built-in casts are too lenient: they accept '1d' and 'NaN' as numbers, '2009' as a date.
_MANTISSA_PATTERN = r"^ *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"([eE][+-]?[0-9]++)? *\z"
# Limit the exponent: exact decimal arithmetic would take minutes on an exponent in the millions.
_SHORT_EXPONENT_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"([eE][+-]?[0-9]{1,3})? *\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Regex for each field of a timestamp format.
_TIMESTAMP_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
    "HH": "[0-9]{2}",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}
ISO_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss", "yyyy-MM-dd")


def is_number(text: ColumnOrName) -> Column:
    """Check whether the text is a plain decimal number."""
    return as_column(text).rlike(_DECIMAL_PATTERN)


def is_integer(text: ColumnOrName) -> Column:
    """Check whether the text is a valid ``bigint`` with no decimal point or exponent."""
    text = as_column(text)
    return text.rlike(r"^ *[+-]?[0-9]++ *\z") & text.try_cast("bigint").isNotNull()


def parse_number(text: ColumnOrName) -> Column:
    """Parse a finite number with optional sign, decimal point, exponent and surrounding spaces."""
    text = as_column(text)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse a number and truncate it to an integer, via decimal so long ids keep all digits."""
    text = as_column(text)
    return F.when(
        text.rlike(_SHORT_EXPONENT_DECIMAL_PATTERN),
        text.try_cast("decimal(38, 19)").try_cast(data_type),
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName, formats: Sequence[str] = ISO_FORMATS) -> Column:
    """Parse a ``timestamp_ntz`` using the first format that fully matches and gives a valid value.

    A format such as 'dd.MM.yyyy HH:mm' must contain yyyy, MM and dd. The fields HH, mm and ss are
    optional and default to 0. All other characters are matched literally.
    """
    candidates = []
    for fmt in formats:
        parts = re.split(f"({'|'.join(_TIMESTAMP_FIELD_PATTERNS)})", fmt)
        if not {"yyyy", "MM", "dd"} <= set(parts):
            raise ValueError(f"the spelling {fmt!r} lacks yyyy, MM or dd")
        groups = {
            name: f"(?<{name}>{regex})"
            for name, regex in _TIMESTAMP_FIELD_PATTERNS.items()
        }
        pattern = (
            rf"^{''.join(groups.get(part) or re.escape(part) for part in parts)}\z"
        )
        fields = (
            f"${{{name}}}" if name in parts else "00"
            for name in _TIMESTAMP_FIELD_PATTERNS
        )
        iso = F.regexp_replace(text, pattern, "{}-{}-{} {}:{}:{}".format(*fields))
        candidates.append(
            F.when(as_column(text).rlike(pattern), iso.try_cast("timestamp_ntz"))
        )
    return F.coalesce(*candidates)


def parse_as(
    text: ColumnOrName, data_type: DataType, formats: Sequence[str] = ()
) -> Column:
    """Parse text as ``data_type`` with the strictest parser available for that type.

    For dates and ``timestamp_ntz``, any custom ``formats`` are tried first.
    """
    if formats and isinstance(data_type, DateType | TimestampNTZType):
        return F.coalesce(
            parse_timestamp(text, formats).cast(data_type), parse_as(text, data_type)
        )
    if isinstance(data_type, StringType):
        return as_column(text)
    if isinstance(data_type, IntegralType):
        return parse_integer(text, data_type.simpleString())
    if isinstance(data_type, DoubleType):
        return parse_number(text)
    if isinstance(data_type, DateType):
        return parse_date(text)
    return as_column(text).try_cast(data_type.simpleString())


def parse_prefixed_id(text: ColumnOrName, prefix: str) -> Column:
    """Extract the numeric id from a key such as ``p:17``: the exact prefix, then 1 to 18 digits."""
    return F.regexp_extract(
        text, rf"^{re.escape(prefix)}([0-9]{{1,18}})\z", 1
    ).try_cast("bigint")


def parse_labelled_amount(text: ColumnOrName, labels: Sequence[str]) -> Column:
    """Extract the amount from text that starts with one of ``labels``.

    A single number is returned as is. Two numbers are treated as a range and yield its midpoint.
    """
    label_pattern = "|".join(map(re.escape, labels))
    pattern = rf"^(?:{label_pattern})[^0-9]*+([0-9]++)[^0-9]*+([0-9]*+)[^0-9]*+\z"
    low, high = (
        F.regexp_extract(text, pattern, group).try_cast("double") for group in (1, 2)
    )
    return F.coalesce((low + high) / 2, low)


def nullify_sentinels(column: ColumnOrName, sentinels: Sequence[object]) -> Column:
    """Replace sentinel values such as -1 or 'N/A' with null so that aggregates ignore them."""
    column = as_column(column)
    return F.when(~column.isin(*sentinels), column)
