"""Column helpers for JSON request bodies.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``), so each
field read below is a JVM-side expression inside whole-stage codegen, and the
JSON type of a value (string, integer, boolean, ...) stays visible.  That is
what the shop's checks need: the string "2" is not a JSON integer, ``0`` and
``""`` are falsy, and an absent field differs from an explicit null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_body(body: Column | str) -> Column:
    """The body as VARIANT; null when absent or not valid JSON."""
    return F.try_parse_json(_c(body))


def kind(doc: Column | str, key: str | None = None) -> Column:
    """JSON type of ``doc`` (or of its field ``key``): STRING, BIGINT, BOOLEAN,
    DECIMAL(p,s), DOUBLE, VOID (JSON null), OBJECT<...>, ARRAY<...>; SQL null
    when the field is absent."""
    value = _c(doc) if key is None else field(doc, key)
    return F.schema_of_variant(value)


def field(doc: Column | str, key: str) -> Column:
    """The raw VARIANT value of a top-level field (null when absent)."""
    return F.try_variant_get(_c(doc), f"$.{key}", "variant")


def is_object(doc: Column | str) -> Column:
    return F.coalesce(kind(doc).startswith("OBJECT"), F.lit(False))


def present(doc: Column | str, key: str) -> Column:
    """The field exists and is not JSON null."""
    k = kind(doc, key)
    return k.isNotNull() & (k != "VOID") & (k != "NULL")


def is_string(doc: Column | str, key: str) -> Column:
    return F.coalesce(kind(doc, key) == "STRING", F.lit(False))


def string(doc: Column | str, key: str) -> Column:
    """The field when it is a JSON string, else null."""
    return F.when(is_string(doc, key), F.try_variant_get(_c(doc), f"$.{key}", "string"))


def nonempty_string(doc: Column | str, key: str) -> Column:
    """The field when it is a non-empty JSON string, else null."""
    s = string(doc, key)
    return F.when(F.length(s) > 0, s)


def is_integer(doc: Column | str, key: str) -> Column:
    """A JSON number with no fractional part (2 and 2.0 alike, as in JavaScript)."""
    value = F.try_variant_get(_c(doc), f"$.{key}", "decimal(38,10)")
    return F.coalesce(is_number(doc, key) & (value == F.floor(value)), F.lit(False))


def integer(doc: Column | str, key: str) -> Column:
    """The field when it is a JSON integer that fits an int, else null."""
    return F.when(is_integer(doc, key), F.try_variant_get(_c(doc), f"$.{key}", "int"))


def boolean(doc: Column | str, key: str) -> Column:
    """The field when it is a JSON boolean, else null."""
    return F.when(kind(doc, key) == "BOOLEAN",
                  F.try_variant_get(_c(doc), f"$.{key}", "boolean"))


def is_number(doc: Column | str, key: str) -> Column:
    k = kind(doc, key)
    return F.coalesce(k.isin(INTEGER_KINDS) | k.startswith("DECIMAL")
                      | k.isin("DOUBLE", "FLOAT"), F.lit(False))


def decimal(doc: Column | str, key: str, scale_type: str = "decimal(38,20)") -> Column:
    """A JSON number, or a string holding a number, as a wide decimal; else null."""
    as_number = F.try_variant_get(_c(doc), f"$.{key}", scale_type)
    s = string(doc, key)
    as_text = F.when(s.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"),
                     F.trim(s).try_cast(scale_type))
    return F.when(is_number(doc, key), as_number).otherwise(as_text)


def truthy(doc: Column | str, key: str) -> Column:
    """JavaScript truthiness of a field: absent, null, false, 0 and "" are falsy."""
    k = kind(doc, key)
    v = _c(doc)
    num = F.try_variant_get(v, f"$.{key}", "double")
    return (F.when(k.isNull() | k.isin("VOID", "NULL"), False)
            .when(k == "BOOLEAN", F.try_variant_get(v, f"$.{key}", "boolean"))
            .when(k == "STRING", F.length(F.try_variant_get(v, f"$.{key}", "string")) > 0)
            .when(is_number(doc, key), F.coalesce(num != 0, F.lit(True)))
            .otherwise(True))


def array(doc: Column | str, key: str) -> Column:
    """The field as array<variant> when it is a JSON array, else null."""
    return F.when(F.coalesce(kind(doc, key).startswith("ARRAY"), F.lit(False)),
                  F.try_variant_get(_c(doc), f"$.{key}", "array<variant>"))


def element_string(value: Column) -> Column:
    """A VARIANT element as a string when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(value, "$", "string"))
