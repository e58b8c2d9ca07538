"""Checking model replies against a JSON Schema.

A response format is a JSON Schema dictionary.  It is interpreted once, on the
Spark driver, into Column expressions over ``try_parse_json``'s variant value,
so the check runs JVM-side in whole-stage code.  ``from_json`` is no validator
(it turns ``{"email": 5}`` into ``"5"``); ``schema_of_variant`` sees real JSON
types.

Supported keywords: ``type`` (object, string, integer, number, boolean, array,
null), ``properties``, ``required``, ``enum``, ``items`` and
``additionalProperties`` (false only).  Others are rejected up front.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_KNOWN = {"type", "properties", "required", "enum", "items", "additionalProperties",
          "description", "title"}
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_SPARK_TYPES = {"string": "string", "integer": "bigint", "number": "double",
                "boolean": "boolean"}


def unwrap_response_format(fmt: dict[str, Any] | str) -> dict[str, Any]:
    """Accept a bare JSON Schema or an OpenAI-style ``json_schema`` response format."""
    if isinstance(fmt, str):
        fmt = json.loads(fmt)
    if fmt.get("type") == "json_schema" and "json_schema" in fmt:
        return fmt["json_schema"]["schema"]
    return fmt


def check_schema(schema: dict[str, Any]) -> None:
    """Raise ValueError for keywords this checker does not support."""
    unknown = set(schema) - _KNOWN
    if unknown:
        raise ValueError(f"unsupported JSON Schema keywords: {sorted(unknown)}")
    if schema.get("additionalProperties", False) not in (False,) and "additionalProperties" in schema:
        if schema["additionalProperties"] is not True:
            raise ValueError("additionalProperties must be true or false")
    for sub in schema.get("properties", {}).values():
        check_schema(sub)
    if "items" in schema:
        check_schema(schema["items"])


def parse_json(text: Column) -> Column:
    """The variant of a text that is one JSON value and nothing else, else null.

    ``try_parse_json`` ignores what follows the first value.  Inside a list and inside
    an object, such a rest makes one of the two invalid or adds an element.
    """
    inside = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(named.isNotNull() & (F.size(inside) == 1), F.try_parse_json(text))


def parse_json_sql(text: str) -> str:
    """The SQL text of ``parse_json``."""
    return (f"CASE WHEN try_parse_json(concat('{{\"v\":', {text}, '}}')) IS NOT NULL AND size(try_variant_get("
            f"try_parse_json(concat('[', {text}, ']')), '$', 'array<variant>')) = 1 THEN try_parse_json({text}) END")


def _path(name: str) -> str:
    return "$['" + name.replace("\\", "\\\\").replace("'", "\\'") + "']"


def _compact_json(value: Any) -> str:
    """JSON text of a value as ``to_json`` writes it for a variant."""
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def conforms(value: Column, schema: dict[str, Any]) -> Column:
    """True when the variant ``value`` satisfies ``schema``; false otherwise.

    ``value`` must be non-null (an absent property is handled by the caller).
    """
    kind = F.schema_of_variant(value)
    typ = schema.get("type")
    checks: list[Column] = []
    if typ == "object":
        checks.append(kind.startswith("OBJECT<"))
        required = set(schema.get("required", []))
        for name, sub in schema.get("properties", {}).items():
            member = F.try_variant_get(value, _path(name), "variant")
            ok = F.coalesce(conforms(member, sub), F.lit(False))
            checks.append(ok if name in required else (member.isNull() | ok))
        if schema.get("additionalProperties") is False:
            allowed = F.array(*[F.lit(n) for n in schema.get("properties", {})]) \
                if schema.get("properties") else F.array().cast("array<string>")
            keys = F.json_object_keys(F.to_json(value))
            checks.append(F.size(F.array_except(keys, allowed)) == 0)
    elif typ == "string":
        checks.append(kind == "STRING")
    elif typ == "integer":
        checks.append(kind.isin(*_INTEGER_TYPES))
    elif typ == "number":
        checks.append(kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL")
                      | kind.isin("FLOAT", "DOUBLE"))
    elif typ == "boolean":
        checks.append(kind == "BOOLEAN")
    elif typ == "null":
        checks.append(F.is_variant_null(value))
    elif typ == "array":
        checks.append(kind.startswith("ARRAY<"))
        if "items" in schema:
            items = F.try_variant_get(value, "$", "array<variant>")
            checks.append(F.forall(items, lambda x: F.coalesce(conforms(x, schema["items"]),
                                                                F.lit(False))))
    elif typ is not None:
        raise ValueError(f"unsupported type {typ!r}")
    if "enum" in schema:
        checks.append(F.to_json(value).isin(*map(_compact_json, schema["enum"])))
    if not checks:
        return F.lit(True)
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return out


def reply_conforms(text: str, schema: dict[str, Any]) -> bool:
    """Whether a reply is JSON that satisfies ``schema``, for use inside tasks."""
    try:
        return _satisfies(json.loads(text), schema)
    except ValueError:
        return False


def _satisfies(value: Any, schema: dict[str, Any]) -> bool:
    kinds = {"object": dict, "array": list, "string": str, "boolean": bool, "integer": int, "number": (int, float), "null": type(None)}
    kind = schema.get("type")
    if kind and (not isinstance(value, kinds[kind]) or (isinstance(value, bool) and kind != "boolean")):
        return False
    if "enum" in schema and _compact_json(value) not in map(_compact_json, schema["enum"]):
        return False
    if kind == "array":
        return all(_satisfies(item, schema.get("items", {})) for item in value)
    if kind == "object":
        known = schema.get("properties", {})
        return (set(schema.get("required", [])) <= value.keys()
                and (schema.get("additionalProperties") is not False or value.keys() <= known.keys())
                and all(_satisfies(value[name], sub) for name, sub in known.items() if name in value))
    return True


_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _sql_str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def conforms_sql(value: str, schema: dict[str, Any], depth: int = 0) -> str:
    """The SQL text of ``conforms``: true when the variant expression ``value``
    satisfies ``schema`` (property names must be plain identifiers)."""
    kind = f"schema_of_variant({value})"
    typ = schema.get("type")
    checks: list[str] = []
    if typ == "object":
        checks.append(f"{kind} LIKE 'OBJECT<%'")
        required = set(schema.get("required", []))
        for name, sub in schema.get("properties", {}).items():
            if not _IDENT.match(name):
                raise ValueError(f"property {name!r} cannot be checked from SQL")
            member = f"try_variant_get({value}, '$.{name}', 'variant')"
            ok = f"coalesce({conforms_sql(member, sub, depth + 1)}, false)"
            checks.append(ok if name in required else f"({member} IS NULL OR {ok})")
        if schema.get("additionalProperties") is False:
            names = ", ".join(_sql_str(n) for n in schema.get("properties", {}))
            allowed = f"array({names})" if names else "CAST(array() AS array<string>)"
            checks.append(f"size(array_except(json_object_keys(to_json({value})), {allowed})) = 0")
    elif typ == "string":
        checks.append(f"{kind} = 'STRING'")
    elif typ == "integer":
        checks.append(f"{kind} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT')")
    elif typ == "number":
        checks.append(f"({kind} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE') "
                      f"OR {kind} LIKE 'DECIMAL%')")
    elif typ == "boolean":
        checks.append(f"{kind} = 'BOOLEAN'")
    elif typ == "null":
        checks.append(f"is_variant_null({value})")
    elif typ == "array":
        checks.append(f"{kind} LIKE 'ARRAY<%'")
        if "items" in schema:
            x = f"x{depth}"
            inner = conforms_sql(x, schema["items"], depth + 1)
            checks.append(f"forall(try_variant_get({value}, '$', 'array<variant>'), "
                          f"{x} -> coalesce({inner}, false))")
    elif typ is not None:
        raise ValueError(f"unsupported type {typ!r}")
    if "enum" in schema:
        options = ", ".join(_sql_str(_compact_json(o)) for o in schema["enum"])
        checks.append(f"to_json({value}) IN ({options})")
    return " AND ".join(f"({c})" for c in checks) if checks else "true"


@dataclass(frozen=True)
class ResponseFormat:
    """A JSON Schema that model replies must satisfy.

    ``parse(text)`` gives a struct with ``valid`` (null for null text) and
    ``value``: the typed value for a scalar schema, or a struct of the declared
    properties for an object schema.
    """

    schema: dict[str, Any]
    name: str = "reply"

    def __post_init__(self) -> None:
        check_schema(self.schema)

    @classmethod
    def of(cls, fmt: dict[str, Any] | str) -> "ResponseFormat":
        """A response format from a JSON Schema or an OpenAI-style ``json_schema`` format."""
        raw = json.loads(fmt) if isinstance(fmt, str) else fmt
        name = raw.get("json_schema", {}).get("name", "reply") if isinstance(raw, dict) else "reply"
        return cls(unwrap_response_format(raw), name)

    def to_json(self) -> str:
        """The format as an OpenAI-style ``json_schema`` response format (JSON text)."""
        return json.dumps({"type": "json_schema",
                           "json_schema": {"name": self.name, "schema": self.schema,
                                           "strict": True}})

    def valid(self, text: Column) -> Column:
        """Null for null text; true when ``text`` is JSON satisfying the schema."""
        parsed = parse_json(text)
        return F.when(text.isNull(), F.lit(None).cast("boolean")).otherwise(
            F.coalesce(F.when(parsed.isNotNull(), conforms(parsed, self.schema)), F.lit(False)))

    def value(self, text: Column) -> Column:
        """The typed value of a conforming reply (null when not conforming)."""
        parsed = parse_json(text)
        typ = self.schema.get("type")
        if typ == "object":
            fields = []
            for name, sub in self.schema.get("properties", {}).items():
                spark_type = _SPARK_TYPES.get(sub.get("type"), "string")
                fields.append(F.try_variant_get(parsed, _path(name), spark_type).alias(name))
            typed = F.struct(*fields) if fields else F.lit(None)
        else:
            typed = F.try_variant_get(parsed, "$", _SPARK_TYPES.get(typ, "string"))
        return F.when(self.valid(text), typed)

    def parse(self, text: Column) -> Column:
        """struct(valid, value) for a reply column."""
        return F.struct(self.valid(text).alias("valid"), self.value(text).alias("value"))

    def valid_sql(self, text: str) -> str:
        """SQL text of ``valid`` for the SQL string expression ``text``."""
        parsed = parse_json_sql(text)
        return (f"CASE WHEN {text} IS NULL THEN CAST(NULL AS BOOLEAN) ELSE "
                f"coalesce({parsed} IS NOT NULL AND ({conforms_sql(parsed, self.schema)}), false) "
                "END")

    def register_sql(self, spark, name: str | None = None) -> str:
        """Register ``<name>_valid(reply STRING) RETURNS BOOLEAN`` as a temporary
        SQL function, so SQL queries can check replies against this schema.
        The check runs in the JVM.  Returns the function name."""
        fn = f"{name or self.name}_valid"
        if not _IDENT.match(fn):
            raise ValueError(f"{fn!r} is not a valid function name")
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {fn}(reply STRING) RETURNS BOOLEAN "
                  f"RETURN {self.valid_sql('reply')}")
        return fn


# The extraction schema: an object whose optional property ``email`` is a string.
EMAIL_SCHEMA = ResponseFormat(
    {"type": "object", "properties": {"email": {"type": "string"}}}, name="extraction")
