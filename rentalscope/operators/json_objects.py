"""Parse JSON text once and extract one variant column per requested path.

Spark's parser rejects some valid objects: those with duplicate keys, very long keys or numbers, or
very deep nesting. Only rejected records fall back to a Python parser, which normalizes the valid
ones into a form that Spark accepts.
"""

import hashlib
import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalscope.functions.variants import get_path

IS_OBJECT = "is_object"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
    "maxStringLen": str(2**31 - 1),
}

# Maximum key or number length, and maximum nesting depth, that normalization leaves unchanged.
_LONGEST_LITERAL, _DEEPEST_LEVEL = 900, 32
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])')


def _path_to_column_name(path: str) -> str:
    return "at/" + path.replace(".", "/")


def value_at(path: str) -> Column:
    """Return the variant that ``parse_objects`` extracted for a dotted path, or null if absent."""
    return F.col(_path_to_column_name(path))


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter through a projection by inlining the projected expression, which would
    evaluate an expensive expression twice. It cannot do this through a generator.
    """
    return F.explode(F.array(column))


def parse_objects(
    df: DataFrame, text_col: str, paths: Collection[str], extended: bool = False
) -> DataFrame:
    """Parse ``text_col`` as JSON, adding ``IS_OBJECT`` and a ``value_at`` column for each path.

    ``IS_OBJECT`` is true if the text is exactly one JSON object. Fields outside ``paths`` are
    skipped without being materialized, and requested fields may have any type. For duplicate keys,
    the last value is used. With ``extended`` JSON, an integer too long for Spark is preserved in a
    ``$numberDecimal`` wrapper; otherwise it becomes infinity.
    """
    keys = sorted({path.split(".")[0] for path in paths})

    @F.arrow_udf("string")
    def normalize_rejected(batch: pa.Array) -> pa.Array:
        normalized = [
            _normalize_json_object(data, keys, extended)
            for data in batch.drop_null().to_pylist()
        ]
        is_rejected = batch.is_valid().to_numpy(zero_copy_only=False)
        return pa.array([None, *normalized], pa.string()).take(
            is_rejected.cumsum() * is_rejected
        )

    def extract_path(path: str) -> Column:
        key, _, subpath = path.partition(".")
        value = F.col("object")[key]
        return get_path(value, subpath) if subpath else value

    rejected_bytes = F.when(F.col("at_once").isNull(), F.col(text_col).cast("binary"))
    return (
        df.withColumn("envelope", _parse_envelope(F.col(text_col), keys))
        .withColumn("at_once", with_pushdown_barrier(_unwrap_envelope(F.col(text_col))))
        .withColumn("rewritten", normalize_rejected(rejected_bytes))
        .withColumn("envelope", _parse_envelope(F.col("rewritten"), keys))
        .withColumn(
            "object",
            with_pushdown_barrier(
                F.coalesce("at_once", _unwrap_envelope(F.col("rewritten")))
            ),
        )
        .select(
            *df.columns,
            F.col("object").isNotNull().alias(IS_OBJECT),
            *[extract_path(path).alias(_path_to_column_name(path)) for path in paths],
        )
    )


def _parse_envelope(text: Column, keys: Collection[str]) -> Column:
    """Parse ``text`` between two sentinels in an array, since Spark ignores trailing content.

    The sentinels hold the hash of ``text``, so input that closes the array early cannot forge them.
    """
    sentinel = F.concat(F.lit('{"_seal":'), F.xxhash64(text).cast("string"), F.lit("}"))
    fields_ddl = ", ".join(f"`{key}` variant" for key in keys)
    return F.from_json(
        F.concat(
            F.lit('{"items":['),
            sentinel,
            F.lit(","),
            text,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        ),
        f"items array<struct<{fields_ddl}, _seal bigint>>, damaged string",
        _STRICT_JSON_OPTIONS,
    )


def _unwrap_envelope(text: Column) -> Column:
    """Return the object in the ``envelope`` column, or null unless ``text`` is a single object."""
    items = F.col("envelope.items")
    first_matches, last_matches = (
        F.get(items, index)["_seal"] == F.xxhash64(text) for index in (0, 2)
    )
    is_valid = (
        F.col("envelope.damaged").isNull()
        & (F.size(items) == 3)
        & first_matches
        & last_matches
    )
    return F.when(is_valid, items[1])


def _normalize_json_object(
    data: bytes, keys: Collection[str], extended: bool
) -> str | None:
    """Reserialize the ``keys`` fields within Spark's limits, or return None if not a JSON object."""

    def serialize(value: object) -> str:
        if isinstance(value, dict):
            return (
                "{"
                + ",".join(
                    f"{serialize_key(k)}:{serialize(v)}" for k, v in value.items()
                )
                + "}"
            )
        if isinstance(value, list):
            return "[" + ",".join(map(serialize, value)) + "]"
        return (
            serialize_number(value.decode())
            if isinstance(value, bytes)
            else json.dumps(value)
        )

    def serialize_key(key: str) -> str:
        quoted = json.dumps(key)
        is_too_long = len(quoted) > _LONGEST_LITERAL
        return (
            f'"{hashlib.sha256(quoted.encode()).hexdigest()}"'
            if is_too_long
            else quoted
        )

    def serialize_number(literal: str) -> str:
        if len(literal) <= _LONGEST_LITERAL:
            return literal
        if extended and literal.lstrip("-").isdigit():
            return serialize({"$numberDecimal": literal})
        return repr(float(literal)).replace("inf", "1e999")

    try:
        document = _parse_strict_json(_truncate_deep_nesting(data.decode()))
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    return serialize({key: document[key] for key in keys if key in document})


def _parse_strict_json(text: str) -> object:
    """Parse strict JSON, preserving each number literal as raw bytes."""

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON.")

    return json.loads(
        text,
        parse_int=str.encode,
        parse_float=str.encode,
        parse_constant=reject_constant,
    )


def _truncate_deep_nesting(text: str) -> str:
    """Validate containers beyond the depth limit, innermost first, and replace them with ``[]``."""
    depth, stack = 0, [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("[", "{") and (depth := depth + 1) > _DEEPEST_LEVEL:
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and (depth := depth - 1) >= _DEEPEST_LEVEL:
            _parse_strict_json("".join(stack.pop()))
            stack[-1].append("[]")
    return "".join(stack[0])
