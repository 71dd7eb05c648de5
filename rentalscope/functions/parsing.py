"""Parsers for manually entered numbers, amounts, dates and cast lists. Invalid input yields null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentalscope.functions import variants

# Substrings stripped from monetary amounts, in this order.
CURRENCY_SYMBOLS = (" ", "$", "Euro", "€")

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_PADDING_PATTERN = r"[\s\p{Z}\x1c-\x1f\x85]*+"
_DECIMAL_PATTERN = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
_INTEGER_PART_PATTERN = r"([+-]?[0-9]++)(?:\.[0-9]*+)?"
_DECIMAL_COMMA_PATTERN = r"^([^,.]*+),([^,.]{0,2})\z"
_NON_FINAL_DOT_PATTERN = r"\.(?=[^.]*+\.)"
_ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?)?\z"
)


def _extract_full_match(
    text: Column, pattern: str, padding: str = _PADDING_PATTERN
) -> Column:
    """Return the first capture group if ``pattern`` matches all of ``text``, else an empty string.

    The patterns reject values that a plain cast would accept, such as '5f', '0x1p3' and 'NaN'.
    """
    return F.regexp_extract(text, rf"^{padding}{pattern}{padding}\z", 1)


def _to_finite_double(numeric_text: Column) -> Column:
    # Modulo infinity leaves finite values unchanged and turns overflow into NaN. Unlike a
    # comparison, it references the expression only once, so the text is not parsed twice.
    return F.nanvl(numeric_text.try_cast("double") % float("inf"), F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point, exponent and outer whitespace."""
    return _to_finite_double(_extract_full_match(text, _DECIMAL_PATTERN))


def parse_whole_number(text: Column) -> Column:
    """Parse a number and truncate it toward zero. Return null if it overflows a bigint.

    Digits are cast directly from the text where possible, because doubles lose precision above 2^53.
    """
    number = parse_number(text)
    return F.coalesce(
        _extract_full_match(text, _INTEGER_PART_PATTERN).try_cast("bigint"),
        F.when(F.abs(number) < 2.0**63, number.try_cast("bigint")),
    )


def parse_money(text: Column) -> Column:
    """Parse an amount that may contain currency symbols and thousands separators.

    The decimal separator is a lone comma followed by at most two characters, or else the last dot.
    So '4,99 €' is 4.99, '$1,250' is 1250, '1.234.56' is 1234.56 and '1.202,49' is 1.20249.
    """
    stripped = F.btrim(text, F.lit(_WHITESPACE))
    for symbol in CURRENCY_SYMBOLS:
        stripped = F.replace(stripped, F.lit(symbol))
    without_commas = F.replace(
        F.regexp_replace(stripped, _DECIMAL_COMMA_PATTERN, "$1.$2"), F.lit(",")
    )
    without_extra_dots = F.regexp_replace(stripped, _NON_FINAL_DOT_PATTERN, "")
    normalized = F.when(text.contains(","), without_commas).otherwise(
        without_extra_dots
    )
    return _to_finite_double(
        _extract_full_match(normalized, _DECIMAL_PATTERN, padding="")
    )


def parse_wall_time(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date or timestamp without time zone conversion. A trailing 'Z' is ignored.

    ``other_formats`` are fallback date patterns, such as 'dd/MM/yyyy'.
    """
    iso_timestamp = F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )
    return F.coalesce(
        iso_timestamp,
        *[F.try_to_date(text, fmt).cast("timestamp_ntz") for fmt in other_formats],
    )


def sort_names(names: Column) -> Column:
    """Sort names by code point, keeping duplicates and dropping nulls and empty strings."""
    # Nulls sort before the single '' sentinel and all names sort after it. Unlike a lambda
    # filter, these functions support whole-stage code generation.
    sorted_names = F.sort_array(F.array_append(F.array_remove(names, ""), ""))
    start_position = (F.array_position(sorted_names, "") + 1).cast("int")
    return F.slice(sorted_names, start_position, F.array_size(sorted_names))


def parse_cast(value: Column, given_names: bool = True) -> Column:
    """Extract sorted actor names from a variant array or map of strings or actor objects.

    If ``given_names`` is true, fall back to an object's ``nombre`` when ``nombre_actor`` is missing.
    """

    def get_actor_name(item: Column) -> Column:
        fallback = (
            F.coalesce(variants.get_path(item, "nombre"), item) if given_names else item
        )
        has_actor_name = variants.get_path(item, "nombre_actor", "string") != ""
        return F.when(
            has_actor_name, variants.get_path(item, "nombre_actor")
        ).otherwise(fallback)

    names = F.transform(
        F.transform(variants.items(value), get_actor_name), variants.string_value
    )
    return F.sort_array(F.filter(names, lambda text: text != ""))
