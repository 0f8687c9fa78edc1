"""Validate JSON values against JSON Schemas using built-in Spark functions.

Schemas are passed as column data, so the query plan does not depend on their number or depth. Each step validates one
nesting level and collects the properties and items for the next. The supported keywords are `type`, `enum`,
`required`, `properties`, `additionalProperties: false`, `items`, `minimum`, `maximum`, `minLength`, `maxLength`,
`minItems` and `maxItems`; others are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps the first character of a serialized JSON value to its type. Anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_MEMBERS = "map<string, variant>"
_ITEMS = "array<variant>"
_NAMES = "array<string>"


def find_violations(value: Column, schema: Column) -> Column:
    """Validate a variant `value` against a variant `schema`. Return violations as `path: keyword`, outermost first."""

    def make_state(nodes: Column, violations: Column) -> Column:
        return F.struct(nodes.alias("nodes"), violations.alias("found"))

    def validate_level(acc: Column, _: Column) -> Column:
        violations = F.flatten(F.transform(acc["nodes"], _node_violations))
        return make_state(
            F.flatten(F.transform(acc["nodes"], _children)),
            F.concat(acc["found"], violations),
        )

    # The number of objects in a schema is an upper bound on its depth.
    levels = F.array_repeat(F.lit(0), F.regexp_count(F.to_json(schema), F.lit(r"\{")))
    initial_state = make_state(
        F.array(_node(F.lit("$"), value, schema)), F.array().cast(_NAMES)
    )
    return F.aggregate(levels, initial_state, validate_level, lambda acc: acc["found"])


def _node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _keyword(node: Column, name: str, data_type: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", data_type)


def _value(node: Column, data_type: str) -> Column:
    return F.try_variant_get(node["value"], "$", data_type)


def _flatten_non_null(*arrays: Column) -> Column:
    """Concatenate the arrays, dropping null arrays and null elements."""
    return F.filter(F.flatten(F.filter(F.array(*arrays), F.isnotnull)), F.isnotnull)


def _children(node: Column) -> Column:
    """Return child nodes for the object properties and array items that have a subschema."""

    def property_node(entry: Column) -> Column:
        schema = F.try_element_at(_keyword(node, "properties", _MEMBERS), entry["key"])
        return _node(
            F.concat_ws(".", node["path"], entry["key"]), entry["value"], schema
        )

    def item_node(value: Column, index: Column) -> Column:
        return _node(
            F.format_string("%s[%d]", node["path"], index),
            value,
            _keyword(node, "items", "variant"),
        )

    properties = F.transform(F.map_entries(_value(node, _MEMBERS)), property_node)
    items = F.transform(_value(node, _ITEMS), item_node)
    return F.filter(
        _flatten_non_null(properties, items), lambda child: child["schema"].isNotNull()
    )


def _node_violations(node: Column) -> Column:
    value_json = F.to_json(node["value"])
    type_map = F.create_map(
        *(F.lit(part) for pair in _TYPE_BY_FIRST_CHAR.items() for part in pair)
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.left(value_json, F.lit(1))), F.lit("number")
    )
    number = F.when(json_type == "number", _value(node, "double"))
    allowed_types = F.coalesce(
        _keyword(node, "type", _NAMES), F.array(_keyword(node, "type", "string"))
    )
    is_integer = (number % 1).eqNullSafe(0)
    is_violated = {
        "type": ~F.exists(
            allowed_types,
            lambda name: (name == json_type) | ((name == "integer") & is_integer),
        ),
        "enum": ~F.exists(
            _keyword(node, "enum", _ITEMS),
            lambda option: F.to_json(option) == value_json,
        ),
    }
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", number),
        (
            "minLength",
            "maxLength",
            F.when(json_type == "string", F.length(_value(node, "string"))),
        ),
        ("minItems", "maxItems", F.array_size(_value(node, _ITEMS))),
    ):
        is_violated[min_keyword] = _keyword(node, min_keyword, "double") > actual
        is_violated[max_keyword] = _keyword(node, max_keyword, "double") < actual

    def format_property_violations(names: Column, keyword: str) -> Column:
        return F.transform(
            names, lambda name: F.format_string(f"%s.%s: {keyword}", node["path"], name)
        )

    actual_keys = F.map_keys(_value(node, _MEMBERS))
    declared_keys = F.coalesce(
        F.map_keys(_keyword(node, "properties", _MEMBERS)), F.array().cast(_NAMES)
    )
    is_closed = ~_keyword(node, "additionalProperties", "boolean")
    return _flatten_non_null(
        F.array(
            *(
                F.when(failed, F.concat(node["path"], F.lit(f": {name}")))
                for name, failed in is_violated.items()
            )
        ),
        format_property_violations(
            F.array_except(_keyword(node, "required", _NAMES), actual_keys), "required"
        ),
        format_property_violations(
            F.when(is_closed, F.array_except(actual_keys, declared_keys)),
            "additionalProperties",
        ),
    )
