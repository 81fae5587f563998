"""Strict JSON parsing.

``from_json`` ignores anything after the first document and coerces between numbers and strings.
This module parses a document once into a variant, then extracts values by path and declared
schema. A value with a mismatched JSON type becomes null without affecting other values.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    VariantType,
)

# Spark's parser rejects the entire document if any string exceeds this length.
_MAX_STRING = 20_000_000
_IN_STRING = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_NEXT_OVERSIZED_STRING = (
    rf'\G((?:[^"]++|"{_IN_STRING}{{0,{_MAX_STRING}}}+")*+)"{_IN_STRING}*+"'
)


def parse_document(text: Column) -> Column:
    """Parse text for this module's accessors, returning null unless it is exactly one JSON document.

    The text is parsed as the first element of ``[text, sentinel]``. The sentinel is the text's own hash,
    which the text cannot contain, so it is the second element only if there is no trailing content.
    Strings over 20 million characters become null without affecting other values.
    """
    sentinel = F.xxhash64(text)
    is_oversized = F.octet_length(text) > _MAX_STRING
    text = F.when(
        is_oversized, F.regexp_replace(text, _NEXT_OVERSIZED_STRING, "$1null")
    ).otherwise(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    return _bind_once(
        wrapped,
        lambda pair: F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel, pair
        ),
    )


def value_at(document: Column, path: str, schema: str) -> Column:
    """Extract the value at a path such as ``$.data[0]``, nulling any part whose JSON type does not match ``schema``."""
    data_type = DataType.fromDDL(schema)
    return _bind_once(
        _get_variant(document, path, _to_variant_ddl(data_type)),
        lambda value: _cast_variant_leaves(value, data_type),
    )


def is_object(document: Column, path: str = "$") -> Column:
    """Check whether the value at ``path`` is a JSON object."""
    return _get_variant(document, path, "struct<>").isNotNull()


def is_non_null(document: Column, path: str) -> Column:
    """Check whether a non-null value exists at ``path``."""
    return _get_variant(document, path, "string").isNotNull()


def array_length(document: Column, path: str) -> Column:
    """Return the length of the array at ``path``, or null if the value is missing or not an array."""
    return F.array_size(_get_variant(document, path, "array<struct<>>"))


def json_type(value: Column) -> Column:
    """Return a variant's JSON type name: string, number, boolean, array, object or null."""
    return (
        F.when(value.isNull() | F.is_variant_null(value), "null")
        .when(value.try_cast("struct<>").isNotNull(), "object")
        .when(value.try_cast("array<struct<>>").isNotNull(), "array")
        .when(F.schema_of_variant(value) == "STRING", "string")
        .when(F.schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def encode(value: Column) -> Column:
    """Serialize a struct, map or array to JSON, including null fields."""
    return F.to_json(value, {"ignoreNullFields": "false"})


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _get_variant(document: Column, path: str, schema: str) -> Column:
    return F.try_variant_get(document, path.replace("$", "$[0]", 1), schema)


def _to_variant_ddl(data_type: DataType) -> str:
    """Return the DDL for ``data_type`` with every scalar leaf replaced by a variant."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'`{f.name}` {_to_variant_ddl(f.dataType)}' for f in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{_to_variant_ddl(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<string, {_to_variant_ddl(data_type.valueType)}>"
    return "variant"


def _cast_variant_leaves(value: Column, data_type: DataType) -> Column:
    """Cast the variant leaves of ``value`` to their declared types, or to null on a JSON type mismatch."""
    if data_type in (VariantType(), StructType()):
        return value
    if isinstance(data_type, StructType):
        fields = (
            _cast_variant_leaves(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _cast_variant_leaves(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value,
            lambda _, map_value: _cast_variant_leaves(map_value, data_type.valueType),
        )
    return F.when(
        _matches_declared_type(F.schema_of_variant(value), data_type),
        value.try_cast(data_type),
    )


def _matches_declared_type(variant_type: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return variant_type == "BIGINT"
    if isinstance(data_type, FractionalType):
        return F.substring_index(variant_type, "(", 1).isin(
            "BIGINT", "DECIMAL", "DOUBLE"
        )
    if isinstance(data_type, StringType | BooleanType):
        return variant_type == data_type.simpleString().upper()
    raise TypeError(f"JSON has no values of type {data_type.simpleString()}")
