"""Typed access to schemaless JSON stored in variant columns.

Spark's variant casts coerce between types, so the string ``"7"`` becomes the number 7. These accessors
are strictly typed, like a document store: a type mismatch returns null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions import ColumnOrName, as_column

# Maps the first two letters of a parsed value's Spark SQL type to its JSON type name.
_JSON_TYPES = """map('OB', 'object', 'AR', 'array', 'ST', 'string', 'BO', 'boolean', 'VO', 'null',
                     'BI', 'number', 'DE', 'number', 'DO', 'number')"""


def json_field(value: ColumnOrName, *path: str) -> Column:
    """Return the value at a path of field names: SQL null if missing, JSON null if explicitly null."""
    if not path:
        return as_column(value)
    return F.try_variant_get(
        value, "$" + "".join(map(_format_path_segment, path)), "variant"
    )


def json_fields(value: ColumnOrName, first_key: str, *nested_keys: str) -> Column:
    """Return all values at a path, flattening intermediate arrays. Each missing value is null."""
    if not nested_keys:
        return F.array(json_field(value, first_key))
    parents = F.flatten(
        F.transform(json_fields(value, first_key, *nested_keys[:-1]), json_elements)
    )
    return F.transform(parents, lambda parent: json_field(parent, nested_keys[-1]))


def json_elements(value: ColumnOrName) -> Column:
    """Return the elements of a JSON array, or wrap any other value in a single-element array."""
    return F.coalesce(json_array(value), F.array(value))


def _format_path_segment(name: str) -> str:
    for quote in "\"'":
        if quote not in name:
            return f"[{quote}{name}{quote}]"
    raise ValueError(f"a field name cannot hold both kinds of quote: {name!r}")


def json_type(value: ColumnOrName) -> Column:
    """Return ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``; SQL null if missing."""
    return F.try_element_at(
        F.expr(_JSON_TYPES), F.left(F.schema_of_variant(value), F.lit(2))
    )


def _cast_if_json_type(value: Column, type_name: str, sql_type: str) -> Column:
    return F.when(
        json_type(value) == type_name, F.try_variant_get(value, "$", sql_type)
    )


def json_string(value: ColumnOrName, *path: str) -> Column:
    """Return the value at ``path`` if it is a JSON string."""
    return _cast_if_json_type(json_field(value, *path), "string", "string")


def json_number(value: ColumnOrName, *path: str) -> Column:
    """Return the value at ``path`` as a double if it is a JSON number."""
    return _cast_if_json_type(json_field(value, *path), "number", "double")


def json_boolean(value: ColumnOrName, *path: str) -> Column:
    """Return the value at ``path`` if it is a JSON boolean."""
    return _cast_if_json_type(json_field(value, *path), "boolean", "boolean")


def json_long(value: ColumnOrName, *path: str) -> Column:
    """Return the value at ``path`` as a long if it is a JSON number equal to a 64-bit integer."""
    field = json_field(value, *path)
    as_long = _cast_if_json_type(field, "number", "bigint")
    return F.when(
        (as_long == field.try_cast("double"))
        & (field.try_cast("decimal(38, 19)") % 1 == 0),
        as_long,
    )


def json_array(value: ColumnOrName, *path: str) -> Column:
    """Return the value at ``path`` as an array of variants if it is a JSON array."""
    return F.try_variant_get(json_field(value, *path), "$", "array<variant>")


def json_object(value: ColumnOrName, *path: str) -> Column:
    """Return the value at ``path`` as a map if it is a JSON object."""
    return F.try_variant_get(json_field(value, *path), "$", "map<string, variant>")
