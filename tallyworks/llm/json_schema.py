"""JSON Schema validation and canonical JSON serialization using Spark's variant type."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    concat,
    flatten,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    named_struct,
    parse_json,
    size,
    to_json,
    transform,
    when,
)

Schema = Mapping[str, Any]

# Patterns that identify a value's type from its serialized JSON.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": r'^"',
    "number": r"^-?\d",
    "boolean": r"^[tf]",
    "null": r"^n",
}
_ANNOTATIONS = {"$schema", "default", "description", "examples", "format", "title"}
_LIMITS = {
    "number": ("minimum", "maximum"),
    "string": ("minLength", "maxLength"),
    "array": ("minItems", "maxItems"),
}
_ASSERTIONS = {
    *(
        "type",
        "enum",
        "pattern",
        "properties",
        "required",
        "additionalProperties",
        "items",
    ),
    *(keyword for pair in _LIMITS.values() for keyword in pair),
}


def to_canonical_json(**fields: Column | str) -> Column:
    """Serialize the non-null fields as a compact JSON object with keys sorted at every level.

    Variant fields are embedded as JSON values; their keys are already sorted.
    """
    struct_args = [arg for name in sorted(fields) for arg in (lit(name), fields[name])]
    return to_json(named_struct(*struct_args), {"ignoreNullFields": "true"})


def find_schema_violations(value: Column, schema: Schema, path: str = "$") -> Column:
    """Return a variant's schema violations as an array of ``<path>: <keyword>`` strings.

    A missing value has no violations. Raises ``ValueError`` for unsupported keywords.
    """
    if unsupported := set(schema) - _ASSERTIONS - _ANNOTATIONS:
        raise ValueError(
            f"{path}: unsupported JSON Schema keywords {sorted(unsupported)}"
        )
    properties = value.try_cast("map<string, variant>")
    direct_violations = [
        when(is_violated, f"{path}{label}")
        for label, is_violated in _iter_assertions(value, schema)
    ]
    violations = [array_compact(array(*direct_violations).cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_schema_violations(properties[name], subschema, f"{path}.{name}")
        )
    if "items" in schema:
        violations.append(
            _find_element_violations(
                value.try_cast("array<variant>"), schema["items"], f"{path}[]"
            )
        )
    if isinstance(schema.get("additionalProperties"), Mapping):
        additional_values = map_values(_get_additional_properties(properties, schema))
        violations.append(
            _find_element_violations(
                additional_values, schema["additionalProperties"], f"{path}.*"
            )
        )
    return concat(*violations)


def _iter_assertions(value: Column, schema: Schema) -> Iterator[tuple[str, Column]]:
    """Yield a label and violation condition for each keyword that applies directly to the value."""
    json_text = to_json(value)
    properties = value.try_cast("map<string, variant>")

    def has_type(json_type: str) -> Column:
        if json_type == "integer":
            return (cast_if_type("number", "double") % 1).eqNullSafe(0)
        return json_text.rlike(_TYPE_PATTERNS[json_type])

    def cast_if_type(json_type: str, sql_type: str) -> Column:
        return when(has_type(json_type), value.try_cast(sql_type))

    if types := schema.get("type"):
        allowed_types = [types] if isinstance(types, str) else types
        yield ": type", value.isNotNull() & ~reduce(
            operator.or_, map(has_type, allowed_types)
        )
    if "enum" in schema:
        allowed_values = [
            to_json(parse_json(lit(json.dumps(enum_value))))
            for enum_value in schema["enum"]
        ]
        yield ": enum", ~json_text.isin(*allowed_values)
    if "pattern" in schema:
        yield ": pattern", ~cast_if_type("string", "string").rlike(schema["pattern"])
    sizes = {
        "number": cast_if_type("number", "double"),
        "string": length(cast_if_type("string", "string")),
        "array": array_size(cast_if_type("array", "array<variant>")),
    }
    for name, (min_keyword, max_keyword) in _LIMITS.items():
        if min_keyword in schema:
            yield f": {min_keyword}", sizes[name] < schema[min_keyword]
        if max_keyword in schema:
            yield f": {max_keyword}", sizes[name] > schema[max_keyword]
    for name in schema.get("required", ()):
        yield f".{name}: required", ~map_contains_key(properties, name)
    if schema.get("additionalProperties") is False:
        yield ": additionalProperties", size(
            _get_additional_properties(properties, schema)
        ) > 0


def _get_additional_properties(properties: Column, schema: Schema) -> Column:
    return map_filter(
        properties, lambda name, _: ~name.isin(list(schema.get("properties", {})))
    )


def _find_element_violations(values: Column, schema: Schema, path: str) -> Column:
    violations = flatten(
        transform(values, lambda value: find_schema_violations(value, schema, path))
    )
    return coalesce(array_distinct(violations), array())
