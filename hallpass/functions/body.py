"""Typed access to JSON request bodies, parsed once into a VARIANT column.

Request bodies are free text: NULL, ``null``, cut-off JSON and wrong types occur.
``try_parse_json`` turns a body into a VARIANT (NULL when unreadable) and
``schema_of_variant`` tells a JSON number from a numeric string, which the strict
event rules need.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the validation rules accept as a number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent, surrounding blanks.
NUMERIC_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL|DOUBLE|FLOAT)"


def parse(body: Column | str = "body") -> Column:
    """The body as a VARIANT, NULL when it is not valid JSON."""
    col = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(col)


PARSED = "body_v"
KEYS = "body_keys"


def with_body(df, body: str = "body"):
    """Parse the body once: add ``body_v`` (VARIANT) and ``body_keys`` (outermost keys).

    Rules then read typed fields from the VARIANT instead of re-parsing the text.
    """
    return df.withColumn(PARSED, parse(body)).withColumn(KEYS, keys(body))


def parsed() -> Column:
    return F.col(PARSED)


class Fields:
    """The parsed body plus per-key columns made once by ``with_fields``.

    Rules that test many keys of one body read the key's JSON type (``_t_<key>``)
    and string value (``_s_<key>``) from columns instead of repeating the VARIANT
    lookups in every branch, which keeps the generated code small.
    """

    def __init__(self, keys_: list[str]):
        # Column names are numbered: JSON keys are case-sensitive, column names are not.
        self.position = {key: i for i, key in enumerate(keys_)}

    def kind(self, key: str) -> Column | None:
        i = self.position.get(key)
        return None if i is None else F.col(f"_t{i}")

    def text(self, key: str) -> Column | None:
        i = self.position.get(key)
        return None if i is None else F.col(f"_s{i}")


def with_fields(df, field_keys: list[str], body: str = "body"):
    """``with_body`` plus the type and string value of each listed key (in that order,
    as ``Fields(field_keys)`` expects)."""
    out = with_body(df, body)
    v = F.col(PARSED)
    for i, key in enumerate(field_keys):
        out = out.withColumn(f"_t{i}", F.schema_of_variant(field(v, key))).withColumn(
            f"_s{i}", F.when(F.col(f"_t{i}") == "STRING", F.try_variant_get(v, _path(key), "string")))
    return out


def _fields_of(v) -> tuple[Column, Fields | None]:
    if isinstance(v, tuple):
        return v[0], v[1]
    return v, None


def parsed_keys() -> Column:
    return F.col(KEYS)


def _path(key: str) -> str:
    return f"$.{key}"


def field(v, key: str) -> Column:
    v, _ = _fields_of(v)
    return F.try_variant_get(v, _path(key), "variant")


def kind(v, key: str | None = None) -> Column:
    """JSON type name of the body (or of one of its keys): OBJECT<..>, STRING, BIGINT, VOID..."""
    v, fields = _fields_of(v)
    if key is not None and fields is not None and fields.kind(key) is not None:
        return fields.kind(key)
    target = v if key is None else field(v, key)
    return F.schema_of_variant(target)


def is_object(v) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def present(v: Column, key: str) -> Column:
    return kind(v, key).isNotNull()


def is_string(v: Column, key: str) -> Column:
    return F.coalesce(kind(v, key) == "STRING", F.lit(False))


def string(v, key: str) -> Column:
    """The key's value when it is a JSON string, else NULL."""
    col, fields = _fields_of(v)
    if fields is not None and fields.text(key) is not None:
        return fields.text(key)
    return F.when(is_string(v, key), F.try_variant_get(col, _path(key), "string"))


def nonempty_string(v: Column, key: str) -> Column:
    return is_string(v, key) & (F.length(string(v, key)) > 0)


def is_json_number(v: Column, key: str) -> Column:
    return F.coalesce(kind(v, key).rlike(_NUMBER_TYPES), F.lit(False))


def is_number(v: Column, key: str) -> Column:
    """A JSON number, or a string holding one (the non-strict rule)."""
    return is_json_number(v, key) | F.coalesce(string(v, key).rlike(NUMERIC_TEXT), F.lit(False))


def number_text(v, key: str) -> Column:
    """The text of a JSON number or of a string holding one, else NULL."""
    col, _ = _fields_of(v)
    return F.when(is_json_number(v, key), F.try_variant_get(col, _path(key), "string")) \
        .otherwise(F.when(is_number(v, key), string(v, key)))


def exact(text: Column) -> Column:
    """The text of a number as a decimal; NULL when it has more than 20 whole digits.

    A double would round ids above 2^53.
    """
    return text.try_cast("decimal(38,18)")


def whole(text: Column) -> Column:
    """The text of a number as a bigint when it is a whole number within its range, else NULL."""
    value = exact(text)
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def json_number_as(v, key: str, kind_: str) -> Column:
    """A JSON number cut to a whole number of type ``kind_``; NULL when it is out of range."""
    col, _ = _fields_of(v)
    text = F.when(is_json_number(v, key), F.try_variant_get(col, _path(key), "string"))
    return exact(text).try_cast(kind_)


def json_whole_number(v, key: str) -> Column:
    """The value as a bigint when it is a JSON number with an integral value."""
    col, _ = _fields_of(v)
    return F.when(is_json_number(v, key), whole(F.try_variant_get(col, _path(key), "string")))


def whole_number(v: Column, key: str) -> Column:
    """Integral value of a JSON number or numeric string, else NULL."""
    return whole(number_text(v, key))


def is_boolean(v: Column, key: str) -> Column:
    """A JSON boolean or the text 'true' / 'false'."""
    return F.coalesce(kind(v, key) == "BOOLEAN", F.lit(False)) | \
        F.coalesce(string(v, key).isin("true", "false"), F.lit(False))


def boolean(v, key: str) -> Column:
    col, _ = _fields_of(v)
    return F.when(F.coalesce(kind(v, key) == "BOOLEAN", F.lit(False)),
                  F.try_variant_get(col, _path(key), "boolean")) \
        .otherwise(F.when(string(v, key) == "true", F.lit(True))
                   .when(string(v, key) == "false", F.lit(False)))


def is_true(v: Column, key: str) -> Column:
    return F.coalesce(boolean(v, key), F.lit(False))


def is_array(v: Column, key: str) -> Column:
    return F.coalesce(kind(v, key).startswith("ARRAY"), F.lit(False))


def array(v, key: str) -> Column:
    """The key's value as array<variant> (NULL when not an array)."""
    col, _ = _fields_of(v)
    return F.when(is_array(v, key), F.try_variant_get(col, _path(key), "array<variant>"))


def element_is_number(e: Column) -> Column:
    t = F.schema_of_variant(e)
    text = F.when(t == "STRING", F.try_variant_get(e, "$", "string"))
    return F.coalesce(t.rlike(_NUMBER_TYPES), F.lit(False)) | \
        F.coalesce(text.rlike(NUMERIC_TEXT), F.lit(False))


def element_is_json_number(e: Column) -> Column:
    return F.coalesce(F.schema_of_variant(e).rlike(_NUMBER_TYPES), F.lit(False))


def element_whole_number(e: Column) -> Column:
    """``whole_number`` of an array element."""
    return F.when(element_is_number(e), whole(F.try_variant_get(e, "$", "string")))


def keys(body: Column | str = "body") -> Column:
    """Outermost keys of a JSON object body."""
    col = F.col(body) if isinstance(body, str) else body
    return F.json_object_keys(col)


def unknown_keys(key_list: Column, allowed: list[str] | Column) -> Column:
    """True when the object's key list has a key outside ``allowed``."""
    allowed_col = allowed if isinstance(allowed, Column) else F.array(*[F.lit(k) for k in allowed])
    return F.coalesce(F.size(F.array_except(key_list, allowed_col)) > 0, F.lit(False))
