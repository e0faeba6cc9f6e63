"""Rows to JSON documents and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def to_document(*cols: Column) -> Column:
    """JSON object text with one field per column; a null is written as JSON null."""
    return F.to_json(F.struct(*cols), KEEP_NULLS)


def from_document(col, schema) -> Column:
    """Struct of ``schema`` fields read from JSON object text; malformed text gives null fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, schema, {"mode": "PERMISSIVE"})


def timestamp_text(col) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` plus a fraction of up to six digits, trailing zeros dropped."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), " ", "T")


def _field_type(variant: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{field}", "variant"))


def parse_user_payload(payload) -> dict[str, Column]:
    """Decode a cached JSON payload into ``valid``, ``id``, ``name`` and ``email``.

    ``valid`` is true only for a JSON object with nothing after it. ``id`` is kept when it is a JSON
    integer that fits 64 bits; ``name`` and ``email`` when they are JSON strings.
    Malformed text yields ``valid = false`` and nulls instead of an error.
    """
    c = F.col(payload) if isinstance(payload, str) else payload
    # The parser stops after the first value, so the text is read as an element
    # of an array: only if it is one whole value does its hash follow as the next.
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(',"'), F.md5(c), F.lit('"]')))
    v = F.when(F.try_variant_get(pair, "$[1]", "string") == F.md5(c), F.try_variant_get(pair, "$[0]", "variant"))
    is_object = v.isNotNull() & F.schema_of_variant(v).startswith("OBJECT")
    id_type = _field_type(v, "id")
    return {
        "valid": F.coalesce(is_object, F.lit(False)),
        "id": F.when(is_object & (id_type == "BIGINT"), F.try_variant_get(v, "$.id", "bigint")),
        "name": F.when(is_object & (_field_type(v, "name") == "STRING"), F.try_variant_get(v, "$.name", "string")),
        "email": F.when(is_object & (_field_type(v, "email") == "STRING"), F.try_variant_get(v, "$.email", "string")),
    }
