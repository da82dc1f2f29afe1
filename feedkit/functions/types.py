"""Declared column types: resolution to Spark types and text casts.

Column maps declare PostgreSQL type names.  ``resolve_type`` maps the
supported ones to Spark SQL types and rejects the rest when a spec is
built.  ``cast_text`` casts staged text strictly by the declared type's text
form, returning the typed value and whether the cast worked (NULL stays NULL
and counts as a success).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ResolvedType:
    declared: str
    spark_type: str | None
    max_chars: int | None = None

    @property
    def supported(self) -> bool:
        return self.spark_type is not None


# Type names that map to one Spark type each.
SIMPLE_TYPES = {
    "varchar": "string",
    "text": "string",
    "name": "string",
    "int2": "smallint",
    "int": "int",
    "int4": "int",
    "int8": "bigint",
    "numeric": "decimal(38,18)",
    "real": "float",
    "float": "double",
    "float8": "double",
    "bool": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "timestamptz": "timestamp",
}

_CHARS = re.compile(r"^(varchar|char)\s*\(\s*(\d+)\s*\)$")
_NUMERIC = re.compile(r"^numeric\s*\(\s*(\d+)\s*,\s*(\d+)\s*\)$")


def resolve_type(declared: str | None) -> ResolvedType:
    """Spark type of a declared type name (case and outer spaces ignored)."""
    if declared is None:
        return ResolvedType("", None)
    key = declared.strip().lower()
    if key in SIMPLE_TYPES:
        return ResolvedType(declared, SIMPLE_TYPES[key])
    m = _CHARS.match(key)
    if m:
        n = int(m.group(2))
        return ResolvedType(declared, "string", n) if n > 0 else ResolvedType(declared, None)
    m = _NUMERIC.match(key)
    if m:
        p, s = int(m.group(1)), int(m.group(2))
        if 1 <= p <= 38 and s <= p:
            return ResolvedType(declared, f"decimal({p},{s})")
    return ResolvedType(declared, None)


def require_supported(columns) -> None:
    """Refuse a spec holding a column whose declared type is unsupported."""
    bad = [f"{c.target_table}.{c.target_column}: {c.target_type}" for c in columns if not resolve_type(c.target_type).supported]
    if bad:
        raise ValueError("unsupported column types: " + ", ".join(bad))


# Patterns end with \z, as $ would let a final line break pass.
_INT = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_FLOAT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE = r"^[0-9]{8}\z"
_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
_LOCAL_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?\z"
_TRUE = ["true", "t", "yes", "y", "on", "1"]
_FALSE = ["false", "f", "no", "n", "off", "0"]


def cast_text(value: Column, declared: str) -> tuple[Column, Column]:
    """Cast staged text to its declared type: ``(typed, ok)``.

    Integers take an optional sign and digits; decimals a sign, digits and a
    point, rounded half away from zero, failing when too wide; dates
    ``yyyy-mm-dd`` or ``yyyymmdd``; ``timestamptz`` an ISO instant with ``Z``
    or an offset, given in UTC.  ``ok`` is false only for a non-NULL value
    that does not cast.
    """
    rt = resolve_type(declared)
    if not rt.supported:
        raise ValueError(f"unsupported type {declared!r}")
    st = rt.spark_type
    null = F.lit(None)
    if st == "string":
        typed = value if rt.max_chars is None else F.substr(value, F.lit(1), F.lit(rt.max_chars))
    elif st in ("smallint", "int", "bigint"):
        typed = F.when(value.rlike(_INT), value.try_cast(st))
    elif st.startswith("decimal"):
        typed = F.when(value.rlike(_DECIMAL), value.try_cast(st))
    elif st in ("float", "double"):
        typed = F.when(value.rlike(_FLOAT), value.try_cast(st))
    elif st == "boolean":
        low = F.lower(value)
        typed = F.when(low.isin(_TRUE), F.lit(True)).when(low.isin(_FALSE), F.lit(False)).otherwise(null.cast("boolean"))
    elif st == "date":
        typed = F.when(value.rlike(_ISO_DATE), value.try_cast("date")).when(
            value.rlike(_COMPACT_DATE), F.try_to_date(value, "yyyyMMdd")
        )
    elif st == "timestamp":
        typed = F.when(value.rlike(_INSTANT), value.try_cast("timestamp"))
    elif st == "timestamp_ntz":
        typed = F.when(value.rlike(_LOCAL_TS), F.regexp_replace(value, "T", " ").try_cast("timestamp_ntz"))
    else:
        raise ValueError(f"no cast for {st}")
    typed = typed.cast(st)
    ok = value.isNull() | typed.isNotNull()
    return typed, ok
