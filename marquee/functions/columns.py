"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.

JSON inputs are parsed into ``VARIANT`` values.  A variant keeps the JSON type
of every member, which the conversion rules need: an absent member
(``variant_get`` gives SQL NULL) differs from an explicit JSON ``null``
(``is_variant_null``), and the number ``1`` differs from the text ``"1"``.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Text forms accepted by the strict converters.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
HMS_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
HM_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def member(v: Column, name: str) -> Column:
    """The member ``name`` of a JSON object variant (SQL NULL when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def members_type(names: tuple[str, ...]) -> str:
    """Type that takes these members out of a JSON object at once, each as ``member`` gives it; the struct
    is NULL when the value is no object."""
    return f"struct<{', '.join(f'{name}: variant' for name in names)}>"


def kind(v: Column) -> Column:
    """JSON kind of a variant: 'STRING', 'BOOLEAN', 'VOID' (JSON null), 'BIGINT', 'DOUBLE',
    'DECIMAL(p,s)', 'OBJECT<..>' or 'ARRAY<..>'; SQL NULL when the value is absent."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_present(v: Column) -> Column:
    """The member exists, with any value including JSON null."""
    return v.isNotNull()


def has_value(v: Column) -> Column:
    """The member exists and is not JSON null."""
    return v.isNotNull() & ~is_json_null(v)


def is_string(v: Column) -> Column:
    return F.coalesce(kind(v) == "STRING", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(kind(v).isin(*INTEGER_KINDS), F.lit(False))


def is_number(v: Column) -> Column:
    k = kind(v)
    return F.coalesce(k.isin(*INTEGER_KINDS) | (k == "DOUBLE") | (k == "FLOAT") | k.startswith("DECIMAL"),
                      F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(kind(v) == "BOOLEAN", F.lit(False))


def as_text(v: Column) -> Column:
    """Variant as text: a JSON string's content, other scalars as their JSON text."""
    return F.try_variant_get(v, "$", "string")


def to_bigint_strict(v: Column) -> Column:
    """A JSON integer, or text made only of digits, as BIGINT; anything else NULL."""
    s = as_text(v)
    return (F.when(is_integer(v), F.try_variant_get(v, "$", "bigint"))
            .when(is_string(v) & s.rlike(DIGITS_PATTERN), s.try_cast("bigint")))


def to_iso_date(v: Column) -> Column:
    """Text in yyyy-MM-dd form that names a real day, as DATE; anything else NULL."""
    s = as_text(v)
    return F.when(is_string(v) & s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def iso_date_text(s: Column) -> Column:
    """Same rule for a plain string column."""
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def to_hms(v: Column) -> Column:
    """Valid HH:mm:ss text unchanged; anything else NULL."""
    s = as_text(v)
    return F.when(is_string(v) & s.rlike(HMS_PATTERN), s)


def hms_text(s: Column) -> Column:
    """A plain string column: HH:mm:ss kept, HH:mm padded with ':00', anything else NULL."""
    return (F.when(s.rlike(HMS_PATTERN), s)
            .when(s.rlike(HM_PATTERN), F.concat(s, F.lit(":00"))))


def to_price(v: Column) -> Column:
    """A JSON number or numeric text as DECIMAL(8,2), rounded half up; NULL on overflow or junk."""
    return (F.when(is_number(v), F.try_variant_get(v, "$", "decimal(8,2)"))
            .when(is_string(v), price_text(as_text(v))))


def price_text(s: Column) -> Column:
    """Numeric text as DECIMAL(8,2), rounded half up; NULL on overflow or junk."""
    return s.try_cast("decimal(8,2)")


def to_boolean_strict(v: Column) -> Column:
    return F.when(is_boolean(v), F.try_variant_get(v, "$", "boolean"))


def to_bigint_array(v: Column) -> Column:
    """A JSON list as ARRAY<BIGINT>, NULL for every element that isn't an integer; NULL when it is no list."""
    return F.transform(F.try_variant_get(v, "$", "array<variant>"),
                       lambda x: F.when(is_integer(x), F.try_variant_get(x, "$", "bigint")))


def event_uid(venue_id: Column, event_date: Column, start_time: Column) -> Column:
    """Idempotency key of a listing: MD5 of the venue id, the date (yyyy-MM-dd) and the
    start time (NULL counts as 00:00:00), concatenated with no separator."""
    return F.md5(F.concat(venue_id.cast("string"), F.date_format(event_date, "yyyy-MM-dd"),
                          F.coalesce(start_time, F.lit("00:00:00"))))


def php_empty(s: Column) -> Column:
    """PHP's ``empty()`` on a form value: absent, '' or '0'."""
    return s.isNull() | (s == "") | (s == "0")


def reasons(*checks: tuple[Column, str]) -> Column:
    """ARRAY<STRING> of the codes whose condition holds, in the given order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]))


def _accents() -> tuple[str, str]:
    """Letters with accents and, in the same order, the plain ones; combining marks follow, without a partner."""
    parts = {chr(c): unicodedata.normalize("NFD", chr(c)) for c in range(0xC0, 0x2000)}
    plain = {c: p[0] for c, p in parts.items() if len(p) > 1 and all(map(unicodedata.combining, p[1:]))}
    marks = [c for c, p in parts.items() if unicodedata.combining(p[0])]
    return "".join([*plain, *marks]), "".join(plain.values())


ACCENTED, UNACCENTED = _accents()


def name_key(s: Column) -> Column:
    """A name without case, accents and outer spaces, for telling whether two names are the same."""
    return F.translate(F.lower(F.trim(s)), ACCENTED, UNACCENTED)
