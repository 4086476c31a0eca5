"""Validate, parse and format XML Schema literals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    replace,
    rpad,
    substring,
    substring_index,
    when,
)

from graphdocs.vocabulary import Vocabulary

_YEAR = "(?!0000)[0-9]{4}"
_DATE = _YEAR + "-[0-9]{2}-[0-9]{2}"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]++)?"
_TIMEZONE = "(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))?"

# Maps the local name of each validated datatype to the regex its literals must fully match.
LEXICAL_FORMS = {
    "integer": "[+-]?[0-9]++",
    "decimal": r"[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)",
    "boolean": "true|false|1|0",
    "gYear": _YEAR,
    "date": _DATE,
    "dateTime": f"{_DATE}T{_TIME}{_TIMEZONE}",
}
_NUMERIC_TYPES = ("integer", "decimal", "gYear")
_DATE_TYPES = ("date", "dateTime")


def _is_xsd_type(
    datatype: Column, names: tuple[str, ...], vocabulary: Vocabulary
) -> Column:
    return datatype.isin(*(vocabulary.xsd + name for name in names))


def _parse_date_prefix(text: Column) -> Column:
    return substring(text, 1, 10).try_cast("date")


def is_validated_datatype(datatype: Column, vocabulary: Vocabulary) -> Column:
    """Check whether validation is supported for the datatype."""
    return _is_xsd_type(datatype, tuple(LEXICAL_FORMS), vocabulary)


def is_valid(text: Column, datatype: Column, vocabulary: Vocabulary) -> Column:
    """Validate untrimmed text against its datatype, and dates against the calendar. Unsupported datatypes pass."""
    checks = []
    for name, pattern in LEXICAL_FORMS.items():
        matches = text.rlike(rf"\A(?:{pattern})\z")
        if name in _DATE_TYPES:
            matches &= _parse_date_prefix(text).isNotNull()
        checks.append(when(datatype == vocabulary.xsd + name, matches))
    return coalesce(*checks, lit(True))


def number_value(text: Column, datatype: Column, vocabulary: Vocabulary) -> Column:
    """Parse a valid integer, decimal or year to the nearest double. Return null for other datatypes."""
    return when(
        _is_xsd_type(datatype, _NUMERIC_TYPES, vocabulary), text.try_cast("double")
    )


def date_value(text: Column, datatype: Column, vocabulary: Vocabulary) -> Column:
    """Parse the date part of a valid date or dateTime, ignoring the time zone. Return null for other datatypes."""
    return when(
        _is_xsd_type(datatype, _DATE_TYPES, vocabulary), _parse_date_prefix(text)
    )


def decimal_text(number: Column, places: int) -> Column:
    """Format an exact number in fixed-point notation, rounding half away from zero."""
    return number.try_cast(f"decimal(38, {places})").cast("string")


def float_text(number: Column, places: int) -> Column:
    """Format a double's shortest decimal representation like ``decimal_text``. Return null for NaN or infinity."""
    # At 1e16 and above, a double may overflow a decimal, and the JVM may print more digits than needed.
    magnitude = F.abs(number)
    candidates = [
        format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    ]
    shortest = coalesce(
        *(
            when(candidate.cast("double") == magnitude, candidate)
            for candidate in candidates
        )
    )
    digits = replace(substring_index(shortest, "e", 1), lit("."))
    integer_part = rpad(digits, substring_index(shortest, "e", -1).cast("int") + 1, "0")
    sign = when(number < 0, "-").otherwise("")
    large_text = concat(sign, integer_part, lit("." + "0" * places if places else ""))
    return when(magnitude < 1e16, decimal_text(number, places)).when(
        magnitude < float("inf"), large_text
    )
