"""Column functions over JSON documents held as Spark variants.

Every function here returns a Column built from Spark's own expressions
(``parse_json``, ``variant_get``, ``to_json``, ``xxhash64``), so callers stay
inside whole-stage code generation and never call into Python per row.

Cast rules used by all typed models:

* integers round half away from zero, booleans become 1/0 and numeric text
  gives its number (a cast through ``decimal(38,0)``);
* timestamps keep the clock reading and drop the zone offset;
* a missing field or a JSON ``null`` gives SQL NULL;
* text is kept byte for byte (emoji, trailing spaces).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

_SIMPLE_KEY = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# JSON text cut into quoted texts, numbers and everything between them.
_TOKENS = r'"(?:[^"\\]++|\\.)*+"|-?\d++(?:\.\d++)?(?:E-?\d++)?|[^"\d-]++'
# A number that was written with an exponent keeps an exponent or a fraction of 0, at whose end one of these follows.
_EXPONENT = r"\dE-?\d"
_NUMBER_ENDS = (",", "]", "}")

# Salt of the second half of a 128-bit value identity; any constant works as
# long as it never changes between runs.
_IDENTITY_SALT = "inboxlake-identity-v1"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_path(*keys: str) -> str:
    """Variant path text for nested object keys: ``json_path("a", "b") == "$.a.b"``."""
    parts = ["$"]
    for key in keys:
        if _SIMPLE_KEY.match(key):
            parts.append("." + key)
        else:
            parts.append("['" + key.replace("'", "\\'") + "']")
    return "".join(parts)


def parse_document(df: DataFrame, name: str) -> Column:
    """JSON text to variant; a column that already is a variant passes through."""
    if isinstance(df.schema[name].dataType, VariantType):
        return F.col(name)
    return F.parse_json(F.col(name))


def get(v: Column | str, *keys: str) -> Column:
    """Case-sensitive nested lookup; a missing key gives SQL NULL, JSON null a variant null."""
    return F.variant_get(_col(v), json_path(*keys), "variant")


def _typed(v: Column | str, keys: tuple[str, ...], spark_type: str, strict: bool) -> Column:
    getter = F.variant_get if strict else F.try_variant_get
    return getter(_col(v), json_path(*keys), spark_type)


def as_string(v: Column | str, *keys: str, strict: bool = True) -> Column:
    """Unquoted text of a value; objects and arrays give their JSON text."""
    return _typed(v, keys, "string", strict)


def as_int(v: Column | str, *keys: str, strict: bool = True) -> Column:
    """64-bit integer, rounding half away from zero; true/false give 1/0."""
    return _typed(v, keys, "decimal(38,0)", strict).cast("bigint")


def as_float(v: Column | str, *keys: str, strict: bool = True) -> Column:
    return _typed(v, keys, "double", strict)


def as_boolean(v: Column | str, *keys: str, strict: bool = True) -> Column:
    return _typed(v, keys, "boolean", strict)


def as_timestamp(v: Column | str, *keys: str, strict: bool = True) -> Column:
    """ISO-8601 text to ``timestamp_ntz``: ``10:00+02:00`` reads as ``10:00``."""
    return _typed(v, keys, "timestamp_ntz", strict)


def canonical_json(v: Column | str) -> Column:
    """Compact JSON text with object keys sorted at every level; NULL when missing."""
    return F.to_json(_col(v))


def _plain_number(token: Column) -> Column:
    """A number without exponent and without zeros at its end; other text as it is."""
    def plain(places: int) -> Column:
        return F.call_function("format_number", token.try_cast(f"decimal(38,{places})"), F.lit("0" + ("." + "#" * places if places else "")))

    # Floating-point numbers have 17 digits, so those from ten million on have 9 places at most.
    large, small = F.coalesce(plain(9), plain(0), token), F.coalesce(plain(38), token)
    return F.when(token.rlike(r"^-?\d+\.0$"), F.regexp_replace(token, r"\.0$", "")) \
        .when(token.rlike(r"^-?[\d.]+E\d+$"), large) \
        .when(token.rlike(r"^-?[\d.]+E-\d+$"), small).otherwise(token)


def comparable_json(v: Column | str) -> Column:
    """Canonical text in which equal numbers are equal too: ``1e7`` reads ``10000000``.

    Only texts that may hold a number written with an exponent are taken apart. Numbers
    too large or too small for 38 digits keep their exponent however they are written.
    """
    text = canonical_json(v)
    # Plain searches first: addresses such as 203.0.113.7 would send most records to a pattern for ".0".
    float_like = text.endswith(".0") | (text.contains("E") & text.rlike(_EXPONENT))
    for end in _NUMBER_ENDS:
        float_like |= text.contains(f".0{end}")
    plain = F.array_join(F.transform(F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0)), _plain_number), "")
    return F.when(float_like, plain).otherwise(text)


def content_key(v: Column | str) -> Column:
    """Deterministic bigint key of a JSON value.

    It depends only on content: object key order does not matter, because
    variants store keys sorted and ``to_json`` writes them in that order.
    A missing value (SQL NULL) hashes the empty string, which no JSON value
    serialises to, so it gets its own key and the key is never NULL.
    """
    return F.xxhash64(F.coalesce(comparable_json(v), F.lit("")))


def value_identity(v: Column | str) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a JSON value's canonical text.

    Grouping on the pair identifies equal JSON values while shuffling 16 bytes
    per row instead of the whole document; with 10^10 distinct values the
    chance of any collision is about 10^-18.
    """
    text = F.coalesce(comparable_json(v), F.lit(""))
    return F.xxhash64(text), F.xxhash64(F.lit(_IDENTITY_SALT), text)


def is_missing_or_null(v: Column | str, *keys: str) -> Column:
    """True when the field is absent or holds JSON null."""
    value = get(v, *keys)
    return value.isNull() | F.is_variant_null(value)
