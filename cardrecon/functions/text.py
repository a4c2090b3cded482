"""Text repair and the JSON validation response of a coupon attempt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrecon.config import NOT_FOUND_NAME
from cardrecon.functions.columns import col
from cardrecon.functions.dates import parse_date


def repair_mojibake(c) -> Column:
    """Undo UTF-8 text that was decoded as Latin-1.

    Only when every character fits in one byte and those bytes are valid UTF-8 that
    differs from the input; correct text such as ``ÑUÑOA`` is left alone.
    """
    s = col(c)
    one_byte = s.rlike(r"^[\x00-\xff]*$")
    candidate = F.when(one_byte, F.encode(s, "ISO-8859-1").cast("string"))
    ok = one_byte & F.is_valid_utf8(candidate) & (candidate != s)
    return F.when(ok, candidate).otherwise(s)


def strip_space(c) -> Column:
    """Remove leading and trailing white space, keep inner spaces."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def repair_name(c) -> Column:
    """Repaired and trimmed name; missing or blank becomes 'No encontrado'."""
    return F.coalesce(F.nullif(strip_space(repair_mojibake(c)), F.lit("")), F.lit(NOT_FOUND_NAME))


RESPONSE_FIELDS = {
    "career": "CARRERA",
    "career_name": "NOMBRE_CARRERA",
    "doc_kind": "TIPO_DOCUMENTO",
    "due_date": "FECHA_VENCIMIENTO",
    "doc_code": "TEXTO_EXPLICATIVO",
}


def _string_field(elem: Column, key: str) -> Column:
    v = F.variant_get(elem, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(v) == F.lit("STRING"),
                  F.nullif(F.variant_get(v, "$", "string"), F.lit("")))


def response_element(response) -> Column:
    """``data[0]`` when ``data`` is an array, ``data`` itself when it is an object, else NULL."""
    v = F.try_parse_json(col(response))
    data = F.variant_get(v, "$.data", "variant")
    shape = F.schema_of_variant(data)
    return (F.when(shape.startswith("ARRAY"), F.variant_get(v, "$.data[0]", "variant"))
            .when(shape.startswith("OBJECT"), data))


def first_token(c) -> Column:
    """First non-empty token of a pipe-separated text, trimmed."""
    tokens = F.filter(F.transform(F.split(col(c), r"\|"), lambda x: F.trim(x)), lambda x: x != F.lit(""))
    return F.get(tokens, 0)


def with_response_fields(df: DataFrame, response: str = "response", prefix: str = "") -> DataFrame:
    """Add career, career_name, doc_kind, due_date and doc_code parsed from a JSON response column.

    The response is parsed once per row into a VARIANT; bad JSON, a missing element or a
    non-string value gives NULL.
    """
    elem = f"{prefix}_response_elem"
    out = df.withColumn(elem, response_element(response))
    e = F.col(elem)
    return (out
            .withColumn(f"{prefix}career", _string_field(e, "CARRERA"))
            .withColumn(f"{prefix}career_name", _string_field(e, "NOMBRE_CARRERA"))
            .withColumn(f"{prefix}doc_kind", _string_field(e, "TIPO_DOCUMENTO"))
            .withColumn(f"{prefix}due_date", parse_date(_string_field(e, "FECHA_VENCIMIENTO"), "yyyyMMdd"))
            .withColumn(f"{prefix}doc_code", first_token(_string_field(e, "TEXTO_EXPLICATIVO")))
            .drop(elem))


def doc_code_of(response) -> Column:
    """Document code of a response: first non-empty token of its explanatory text."""
    return first_token(_string_field(response_element(response), "TEXTO_EXPLICATIVO"))


def career_of(response) -> Column:
    return _string_field(response_element(response), "CARRERA")
