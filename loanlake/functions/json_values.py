"""Helpers for parsing JSON with an unknown schema into Spark's ``variant`` type."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    from_json,
    lit,
    schema_of_variant,
    substring_index,
    try_element_at,
    try_parse_json,
)
from pyspark.sql.types import StructField, StructType, VariantType

from loanlake.functions.expressions import ColumnOrName, typed_literal

_JSON_TYPE_BY_VARIANT_TYPE = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}


def parse_json_object(text: ColumnOrName) -> Column:
    """Parse a JSON object string into a map of keys to variants."""
    return try_parse_json(text).try_cast("map<string,variant>")


def extract_json_fields(text: ColumnOrName, names: Iterable[str]) -> Column:
    """Extract the named JSON fields as a struct of variants. Other fields have no size limit."""
    return from_json(
        text, StructType([StructField(name, VariantType()) for name in names])
    )


def get_json_type(value: ColumnOrName) -> Column:
    """Return the type: ``string``, ``number``, ``boolean``, ``null``, ``object`` or ``array``."""
    variant_type = substring_index(schema_of_variant(value), "<", 1)
    type_mapping = typed_literal(_JSON_TYPE_BY_VARIANT_TYPE, "map<string,string>")
    return coalesce(try_element_at(type_mapping, variant_type), lit("number"))
