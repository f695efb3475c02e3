"""Compile a JSON Schema into a column expression that validates VARIANT values."""

import json
import operator
from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANNOTATIONS = {"$schema", "title", "description", "default", "examples", "format"}

# Possible first characters of a serialized JSON value, by type.
_FIRST_CHARS_BY_TYPE = {
    "object": "{",
    "array": "[",
    "string": '"',
    "number": "-0123456789",
    "boolean": "tf",
    "null": "n",
}


def matches_schema(value: Column, schema: Mapping | bool) -> Column:
    """Return whether ``value`` matches ``schema``. Unsupported keywords raise ``ValueError``."""
    if isinstance(schema, bool):
        return F.lit(schema)
    return reduce(operator.and_, _conditions(value, schema), F.lit(True))


def _conditions(value: Column, schema: Mapping) -> Iterator[Column]:
    json_text = F.to_json(value)
    string = value.try_cast("string")
    number = value.try_cast("double")
    items = value.try_cast("array<variant>")
    fields = value.try_cast("map<string, variant>")

    def is_type(name: str) -> Column:
        if name == "integer":
            return is_type("number") & (number % 1 == 0)
        return F.substring(json_text, 1, 1).isin(*_FIRST_CHARS_BY_TYPE[name])

    def any_of(conditions) -> Column:
        return reduce(operator.or_, conditions, F.lit(False))

    def equals(constant) -> Column:
        return json_text == F.to_json(F.parse_json(F.lit(json.dumps(constant))))

    def has_key(name: str) -> Column:
        return F.map_contains_key(fields, name)

    def check_additional_properties(subschema: Mapping | bool) -> Column:
        declared = list(schema.get("properties", ()))
        additional = F.map_values(
            F.map_filter(fields, lambda name, _: ~name.isin(declared))
        )
        return F.forall(additional, lambda field: matches_schema(field, subschema))

    # Maps each keyword to (the type it applies to or None for all types, its condition builder).
    rules = {
        "type": (
            None,
            lambda t: any_of(map(is_type, [t] if isinstance(t, str) else t)),
        ),
        "const": (None, equals),
        "enum": (None, lambda options: any_of(map(equals, options))),
        "anyOf": (
            None,
            lambda options: any_of(matches_schema(value, sub) for sub in options),
        ),
        "minimum": ("number", lambda limit: number >= limit),
        "maximum": ("number", lambda limit: number <= limit),
        "minLength": ("string", lambda limit: F.length(string) >= limit),
        "maxLength": ("string", lambda limit: F.length(string) <= limit),
        "pattern": ("string", string.rlike),
        "minItems": ("array", lambda limit: F.size(items) >= limit),
        "maxItems": ("array", lambda limit: F.size(items) <= limit),
        "items": (
            "array",
            lambda sub: F.forall(items, lambda item: matches_schema(item, sub)),
        ),
        "required": ("object", lambda names: ~any_of(~has_key(name) for name in names)),
        "properties": (
            "object",
            lambda props: ~any_of(
                has_key(k) & ~matches_schema(fields[k], props[k]) for k in props
            ),
        ),
        "additionalProperties": ("object", check_additional_properties),
    }
    if unknown := set(schema) - set(rules) - _ANNOTATIONS:
        raise ValueError(
            f"These schema keywords are not supported: {', '.join(sorted(unknown))}."
        )
    for keyword, (json_type, build_condition) in rules.items():
        if keyword in schema:
            condition = build_condition(schema[keyword])
            yield ~is_type(json_type) | condition if json_type else condition
