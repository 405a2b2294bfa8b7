"""Readers of JSON request bodies.

A body is parsed once into a VARIANT. A field is then read by its JSON kind,
which keeps apart what typed parsing would merge: an absent field (SQL NULL),
a JSON null (kind ``VOID``), text, numbers, booleans, arrays and objects.
The readers follow JavaScript's loose-typing rules, which the API applies to
request bodies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from classbook.functions.text import JS_SPACE, js_trim


def try_cast(value: Column, to: str) -> Column:
    """Cast that gives NULL instead of failing on bad input."""
    return value.try_cast(to)


def parse_body(body: Column) -> Column:
    """The body as a VARIANT; NULL when it is not valid JSON.

    The parser stops after the first complete value and ignores what follows,
    so the body is parsed inside a two-element array: only a body that is
    exactly one JSON value leaves the sentinel as the second and last element.
    A body that closes the array itself is caught by parsing it as an object's field too.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    whole = ((F.try_variant_get(wrapped, "$[1]", "int") == 0) &
             F.variant_get(wrapped, "$[2]", "variant").isNull() &
             F.try_parse_json(F.concat(F.lit('{"value":'), body, F.lit("}"))).isNotNull())
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def kind_of(value: Column) -> Column:
    """JSON kind of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, ARRAY<..>, OBJECT<..>."""
    return F.schema_of_variant(value)


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object, false otherwise (never NULL)."""
    return F.coalesce(kind_of(v).startswith("OBJECT"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """A top-level field as a VARIANT; SQL NULL when absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def present(v: Column, name: str) -> Column:
    """True when the field is in the body, null or not."""
    return field(v, name).isNotNull()


def is_null_value(v: Column, name: str) -> Column:
    """True when the field is present and is JSON null."""
    return F.coalesce(F.is_variant_null(field(v, name)), F.lit(False))


def _is_number_kind(k: Column) -> Column:
    return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")


def as_text(v: Column, name: str) -> Column:
    """A text field as sent; NULL unless the value is a JSON string."""
    f = field(v, name)
    return F.when(kind_of(f) == "STRING", F.variant_get(f, "$", "string"))


def as_js_string(v: Column, name: str) -> Column:
    """Any scalar field as the text the client language would print; NULL for null or absent."""
    f = field(v, name)
    k = kind_of(f)
    return F.when(k == "STRING", F.variant_get(f, "$", "string")).when(
        (k != "VOID") & ~k.startswith("ARRAY") & ~k.startswith("OBJECT"), F.to_json(f))


def as_bool(v: Column, name: str) -> Column:
    """A JSON boolean, or 1/0; NULL otherwise."""
    f = field(v, name)
    k = kind_of(f)
    num = F.try_variant_get(f, "$", "double")
    return (F.when(k == "BOOLEAN", F.variant_get(f, "$", "boolean"))
            .when(_is_number_kind(k) & (num == 1), F.lit(True))
            .when(_is_number_kind(k) & (num == 0), F.lit(False)))


def as_id(v: Column, name: str) -> Column:
    """An integer id from a JSON integer or integer text; NULL otherwise."""
    f = field(v, name)
    k = kind_of(f)
    text = F.trim(F.try_variant_get(f, "$", "string"))
    integral = (F.try_variant_get(f, "$", "decimal(38,10)") % 1) == 0
    double = F.try_variant_get(f, "$", "double")
    return (F.when(k == "BIGINT", F.try_variant_get(f, "$", "bigint"))
            .when(k.startswith("DECIMAL") & integral, F.try_variant_get(f, "$", "bigint"))
            .when(k.isin("DOUBLE", "FLOAT") & (double == F.floor(double)), try_cast(double, "bigint"))
            .when((k == "STRING") & text.rlike(r"^[+-]?[0-9]+$"), try_cast(text, "bigint")))


def plain_id(v: Column, name: str) -> Column:
    """An id from a whole JSON number or from text of digits alone; NULL otherwise."""
    text = as_text(v, name)
    return F.when(text.isNull() | text.rlike(r"^[0-9]+\z"), as_id(v, name))


def as_int(v: Column, name: str) -> Column:
    """An integer field as INT; NULL when it does not fit."""
    return try_cast(as_id(v, name), "int")


def truthy(v: Column, name: str, if_empty: bool | None = None, if_absent: bool = False) -> Column:
    """The client language's truthiness of a field.

    false, 0, JSON null and '' are false; true, non-zero numbers, non-empty text
    (also 'false' and '0'), arrays and objects are true. ``if_empty`` replaces the
    result for '' and ``if_absent`` is the result for a missing field.
    """
    f = field(v, name)
    k = kind_of(f)
    text = F.try_variant_get(f, "$", "string")
    empty = F.lit(False) if if_empty is None else F.lit(if_empty)
    return (F.when(f.isNull(), F.lit(if_absent))
            .when(k == "VOID", F.lit(False))
            .when(k == "BOOLEAN", F.variant_get(f, "$", "boolean"))
            .when(_is_number_kind(k), F.try_variant_get(f, "$", "double") != 0)
            .when(k == "STRING", F.when(text == "", empty).otherwise(F.lit(True)))
            .otherwise(F.lit(True)))


def _leading(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, rf"^{JS_SPACE}*({pattern})", 1)


DIGITS_PREFIX = r"[+-]?[0-9]+"
NUMBER_PREFIX = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def _cut(number: Column, places: int) -> Column:
    """A number given as text, cut after so many decimals; casting the whole text would round it."""
    plain = F.when(F.lower(number).contains("e"), try_cast(number, "decimal(38,18)").cast("string")).otherwise(number)
    plain = F.regexp_replace(plain, r"^([+-]?)\.", "$10.")
    return try_cast(F.regexp_extract(plain, rf"^[+-]?[0-9]+(?:\.[0-9]{{1,{places}}})?" if places else "^[+-]?[0-9]+", 0), "decimal(38,10)")


def _to_cents(number: Column) -> Column:
    """Rounded half away from zero to cents, for which the third decimal is the last that counts."""
    return try_cast(F.round(_cut(number, 3), 2), "decimal(10,2)")


def leading_int(v: Column, name: str) -> Column:
    """A count read loosely: '' is 0, text gives the digits it starts with, a JSON number is truncated toward zero.

    Text may have white space and a sign before the digits and anything after them, so '1e3' is 1 and '.5' is
    NULL; null, booleans, arrays, objects and absent fields give NULL too.
    """
    f = field(v, name)
    k = kind_of(f)
    text = F.try_variant_get(f, "$", "string")
    lead = _leading(text, DIGITS_PREFIX)
    number = F.when(k == "STRING", F.when(text == "", F.lit("0")).when(lead != "", lead)).when(_is_number_kind(k), text)
    return try_cast(_cut(number, 0), "int")


def leading_money(v: Column, name: str) -> Column:
    """A price read loosely: '' is 0, else the leading number, rounded half away from zero to cents."""
    f = field(v, name)
    k = kind_of(f)
    text = F.try_variant_get(f, "$", "string")
    lead = _leading(text, NUMBER_PREFIX)
    number = F.when(k == "STRING", F.when(text == "", F.lit("0")).when(lead != "", lead)).when(_is_number_kind(k), text)
    return _to_cents(number)


def decimal_money(v: Column, name: str) -> Column:
    """A price given as a JSON number or as decimal text, rounded half away from zero to cents."""
    f = field(v, name)
    k = kind_of(f)
    text = F.trim(F.try_variant_get(f, "$", "string"))
    number = (F.when((k == "STRING") & text.rlike(r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"),
                     text)
              .when(_is_number_kind(k), text))
    return _to_cents(number)


def id_list(v: Column, name: str) -> tuple[Column, Column]:
    """Ids sent as a JSON array of integers or as comma-separated text.

    Returns (ids, valid). '' is an empty list. Any other shape, or a part that
    is not an integer, gives (NULL, false).
    """
    f = field(v, name)
    k = kind_of(f)
    arr = F.try_variant_get(f, "$", "array<bigint>")
    from_array = F.when(k.isin("ARRAY<BIGINT>", "ARRAY<VOID>") & ~F.exists(arr, lambda x: x.isNull()), arr)
    text = F.try_variant_get(f, "$", "string")
    parts = F.transform(F.split(text, ","), lambda p: js_trim(p))
    parts_ok = F.forall(parts, lambda p: p.rlike(r"^[+-]?[0-9]+$"))
    from_text = (F.when(text == "", F.array().cast("array<bigint>"))
                 .when(parts_ok, F.transform(parts, lambda p: try_cast(p, "bigint"))))
    ids = F.when(k.startswith("ARRAY"), from_array).when(k == "STRING", from_text)
    ids = F.when(~F.coalesce(F.exists(ids, lambda x: x.isNull()), F.lit(False)), ids)
    return ids, ids.isNotNull()


def null_token(text: Column) -> Column:
    """NULL for the texts 'null', 'NULL' and ''; the text otherwise."""
    return F.when(~text.isin("null", "NULL", ""), text)


def first_truthy(*cols: Column) -> Column:
    """The first value that is neither NULL, '' nor 0, as the client's ``a || b`` picks it."""
    out = None
    for c in reversed(cols):
        cond = c.isNotNull() & (c.cast("string") != "") & (c.cast("string") != "0")
        out = F.when(cond, c) if out is None else F.when(cond, c).otherwise(out)
    return out


def object_keys(body: Column, is_obj: Column) -> Column:
    """Top-level keys of a JSON object in body order, a repeated key once; NULL when it is not an object."""
    return F.when(is_obj, F.array_distinct(F.json_object_keys(body)))


def null_keys(body: Column, v: Column, is_obj: Column) -> Column:
    """The top-level keys whose value is JSON null, in body order."""
    fields = F.try_variant_get(v, "$", "map<string,variant>")

    def is_null(k):
        return F.coalesce(F.is_variant_null(F.try_element_at(fields, k)), F.lit(False))
    return F.when(is_obj, F.filter(F.array_distinct(F.json_object_keys(body)), is_null))


def duration_minutes(v) -> Column:
    """The class length in minutes: 60 when absent, 0 for JSON null, else an integer reading."""
    f = field(v, "duration")
    return (F.when(f.isNull(), F.lit(60))
            .when(F.is_variant_null(f), F.lit(0))
            .otherwise(as_int(v, "duration")))


def skill_names(v) -> tuple:
    """(skills, new_skills) of a profile update: names joined by ', ' and the names to create."""
    f = field(v, "profileSkills")
    arr = F.when(kind_of(f).startswith("ARRAY"), F.try_variant_get(f, "$", "array<variant>"))

    def name(e):
        return F.try_variant_get(e, "$.skillName", "string")

    def is_new(e):
        sid = F.variant_get(e, "$.skillId", "variant")
        return F.coalesce((kind_of(sid) == "STRING") & F.try_variant_get(sid, "$", "string").startswith("new-"),
                          F.lit(False))

    skills = F.array_join(F.transform(arr, lambda e: F.coalesce(name(e), F.lit(""))), ", ")
    new = F.transform(F.filter(arr, is_new), name)
    return skills, new
