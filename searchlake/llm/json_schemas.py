"""JSON Schema validation compiled to column expressions over VARIANT values."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each bound keyword to (JSON type it applies to, whether it is a lower bound).
BOUND_KEYWORDS = {
    "minimum": ("number", True),
    "maximum": ("number", False),
    "minLength": ("string", True),
    "maxLength": ("string", False),
    "minItems": ("array", True),
    "maxItems": ("array", False),
}
VALIDATED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "required",
    "properties",
    "additionalProperties",
    "items",
    *BOUND_KEYWORDS,
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# Regexes that detect a value's type from the first character of its serialised JSON.
TYPE_PREFIX_PATTERNS = {
    "object": r"\{",
    "array": r"\[",
    "string": '"',
    "boolean": "[tf]",
    "null": "n",
    "number": r"[-\d]",
}


def find_violations(value: Column, schema: Mapping | bool, path: str = "$") -> Column:
    """Validate a VARIANT column against `schema` and return an array of `keyword:path` violations.

    A missing value has no violations. Unsupported keywords raise ValueError so that no constraint is silently skipped.
    """
    if isinstance(schema, bool):
        return F.array_compact(
            F.array(
                F.when(value.isNotNull() & F.lit(not schema), f"not_allowed:{path}")
            )
        )
    if unsupported := schema.keys() - VALIDATED_KEYWORDS - ANNOTATION_KEYWORDS:
        raise ValueError(
            f"unsupported JSON Schema keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    json_text = F.to_json(value)
    has_type = {
        json_type: json_text.rlike(f"^{prefix}")
        for json_type, prefix in TYPE_PREFIX_PATTERNS.items()
    }
    number = value.try_cast("double")
    string = value.try_cast("string")
    fields = value.try_cast("map<string,variant>")
    items = value.try_cast("array<variant>")
    has_type["integer"] = has_type["number"] & (F.rint(number) == number)
    sizes = {"number": number, "string": F.length(string), "array": F.size(items)}

    failure_conditions = {}
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        failure_conditions[f"type:{path}"] = ~F.array_contains(
            F.array(*[has_type[json_type] for json_type in allowed_types]), True
        )
    if "enum" in schema:
        allowed_values = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice))))
            for choice in schema["enum"]
        ]
        failure_conditions[f"enum:{path}"] = ~json_text.isin(allowed_values)
    if "pattern" in schema:
        failure_conditions[f"pattern:{path}"] = has_type["string"] & ~string.rlike(
            schema["pattern"]
        )
    for keyword, (json_type, is_lower_bound) in BOUND_KEYWORDS.items():
        if keyword in schema:
            out_of_bounds = (
                sizes[json_type] < schema[keyword]
                if is_lower_bound
                else sizes[json_type] > schema[keyword]
            )
            failure_conditions[f"{keyword}:{path}"] = (
                has_type[json_type] & out_of_bounds
            )
    for name in schema.get("required", []):
        failure_conditions[f"required:{path}.{name}"] = ~F.map_contains_key(
            fields, name
        )

    violations = [
        F.array(
            *[
                F.when(condition, label)
                for label, condition in failure_conditions.items()
            ]
        ).cast("array<string>")
    ]
    properties = schema.get("properties", {})
    violations += [
        find_violations(fields[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    if "additionalProperties" in schema:
        additional_values = F.map_values(
            F.map_filter(fields, lambda name, _: ~name.isin(list(properties)))
        )
        violations.append(
            _find_element_violations(
                additional_values, schema["additionalProperties"], f"{path}.*"
            )
        )
    if "items" in schema:
        violations.append(_find_element_violations(items, schema["items"], f"{path}[]"))
    return F.array_distinct(F.array_compact(F.concat(*violations)))


def _find_element_violations(
    values: Column, schema: Mapping | bool, path: str
) -> Column:
    return F.coalesce(
        F.flatten(
            F.transform(values, lambda value: find_violations(value, schema, path))
        ),
        F.array(),
    )
