"""Helpers for reading semi-structured JSON values stored as Spark variants."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extended JSON type wrapper keys that hold a string value, as in {"$numberLong": "12"}.
WRAPPER_KEYS = ("$oid", "$date", "$numberLong", "$numberDecimal")


def get_path(value: Column, path: str, data_type: str = "variant") -> Column:
    """Return the value at a dotted ``path``, or null if missing or not castable to ``data_type``.

    A JSON null is distinguishable from a missing value only when ``data_type`` is variant.
    """
    return F.try_variant_get(value, f"$.{path}", data_type)


def is_present(value: Column) -> Column:
    """Check whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~F.is_variant_null(value)


def coalesce_variants(values: Sequence[Column]) -> Column:
    """Return the first of ``values`` that is neither SQL null nor JSON null, even if it is invalid."""
    return F.get(F.filter(F.array(*values), is_present), 0)


def is_container(value: Column) -> Column:
    """Check whether a variant is an array or an object."""
    return F.schema_of_variant(value).rlike("^(ARRAY|OBJECT)")


def string_value(value: Column) -> Column:
    """Return the value of a JSON string variant, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def unwrap(value: Column, keys: Sequence[str] = WRAPPER_KEYS) -> Column:
    """Unwrap the string from an object whose only key is in ``keys``. Other variants are unchanged."""
    if not keys:
        return value
    is_wrapper = F.schema_of_variant(value).isin(
        [f"OBJECT<`{key}`: STRING>" for key in keys]
    )
    return F.when(is_wrapper, _get_object_values(value)[0]).otherwise(value)


def as_text(value: Column) -> Column:
    """Cast a variant to string, serializing non-string values as JSON."""
    return value.cast("string")


def as_numeral(value: Column) -> Column:
    """Cast a variant to string like ``as_text``, but map true and false to '1' and '0'."""
    is_boolean = F.schema_of_variant(value) == "BOOLEAN"
    return F.when(is_boolean, as_text(value.try_cast("int"))).otherwise(as_text(value))


def items(value: Column) -> Column:
    """Return array elements or object values as ``array<variant>``, or null for other types."""
    return F.coalesce(value.try_cast("array<variant>"), _get_object_values(value))


def _get_object_values(value: Column) -> Column:
    return F.map_values(value.try_cast("map<string,variant>"))
