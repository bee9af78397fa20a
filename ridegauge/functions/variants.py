"""Typed accessors for JSON variants. They return null for fields that are null or of another type."""

from ridegauge.functions.literals import quoted
from ridegauge.functions.numbers import finite_or_null


def member(variant: str, path: str = "$", data_type: str = "variant") -> str:
    """Extract the value at a JSON path as ``data_type``, returning null if the cast fails."""
    return f"try_variant_get({variant}, {quoted(path)}, '{data_type}')"


def json_list(variant: str, path: str = "$") -> str:
    """Extract a JSON array as an array of variants."""
    return member(variant, path, "array<variant>")


def json_object(variant: str, path: str = "$") -> str:
    """Extract a JSON object as a map of variants."""
    return member(variant, path, "map<string,variant>")


def json_type(variant: str, path: str = "$") -> str:
    """Return the SQL type name of a field, such as STRING, BOOLEAN, BIGINT or DECIMAL(3,2)."""
    return f"schema_of_variant({variant if path == '$' else member(variant, path)})"


def json_text(variant: str, path: str = "$") -> str:
    """Extract a JSON string."""
    return f"IF({json_type(variant, path)} = 'STRING', {member(variant, path, 'string')}, NULL)"


def json_boolean(variant: str, path: str = "$") -> str:
    """Extract a JSON boolean."""
    return f"IF({json_type(variant, path)} = 'BOOLEAN', {member(variant, path, 'boolean')}, NULL)"


def json_number(variant: str, path: str = "$") -> str:
    """Extract a finite JSON number as a double."""
    is_string_or_boolean = f"{json_type(variant, path)} IN ('STRING', 'BOOLEAN')"
    return f"IF({is_string_or_boolean}, NULL, {finite_or_null(member(variant, path, 'double'))})"


def json_integer(variant: str, path: str = "$") -> str:
    """Extract a JSON number as an int; null if it is fractional or overflows."""
    return f"IF({json_number(variant, path)} % 1 = 0, {member(variant, path, 'int')}, NULL)"
