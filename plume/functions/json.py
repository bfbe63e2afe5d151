"""JSON-related column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, MapType, StringType, StructType

# A decimal number written out in full, optionally in exponent form, or one of
# the non-finite spellings NaN, Infinity and -Infinity.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z|^[+-]?(NaN|Infinity)\z"

# An integer, optionally followed by a zero fraction such as ".0".
_WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"


def is_json_object(text: Column) -> Column:
    """True when all of ``text`` is exactly one JSON object; false for any other
    JSON value, malformed or cut-off text, text around the object, and null or
    empty input. White space around the object is allowed, however long.

    Spark's JSON functions stop at the end of the first value and forgive single
    quotes and raw control characters. So ``text`` is read as the first of two
    array elements, which must be all there is, and what is left of it without its
    strings must hold no quote and no array that ends where another begins.
    """
    unescaped = F.regexp_replace(text, r"(?s)\\.", "")
    frame = F.regexp_replace(unescaped, r'"[^"\x00-\x1F]*+"', "0")
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    shaped = frame.rlike(r"(?s)\A[ \t\r\n]*+\{.*\}[ \t\r\n]*+\z") & ~frame.rlike(r"""["']|\][ \t\r\n]*+\[""")
    return F.coalesce(shaped & whole, F.lit(False))


def sealed_json(text: Column) -> Column:
    """``text`` as a variant beside its own hash, or null.

    A parser stops behind the first JSON value, whatever follows. The hash must be
    found as the next value, which no text can hold of itself, so ``text`` is known to
    be read to its end."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def seals_object(sealed: Column, text: Column) -> Column:
    """True when ``sealed``, from :func:`sealed_json`, holds one object: all of
    ``text``. False for objects that repeat a name, which a variant can't hold."""
    whole = F.try_variant_get(sealed, "$[1]", "bigint") == F.xxhash64(text)
    return F.coalesce(whole & text.rlike(r"\A[ \t\r\n]*+\{"), F.lit(False))


# The text of a variant that is an object whose values are all strings, all numbers,
# or all numbers and names of numbers.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER = r"-?[0-9][^,}\]]*+"
STRING_MAP = rf"\A\{{(?:{_STRING}:{_STRING},?)*+\}}\z"
NUMBER_MAP = rf"\A\{{(?:{_STRING}:{_NUMBER},?)*+\}}\z"
DOUBLE_MAP = rf'\A\{{(?:{_STRING}:(?:{_NUMBER}|"(?:NaN|-?Infinity)"),?)*+\}}\z'


def sealed_reading(sealed: Column, schema: StructType) -> Column:
    """The reading in ``sealed`` as a struct of ``schema``.

    Text takes strings and numbers. ``date`` is an object of strings. ``coordinates``
    is an object of numbers; NaN and the infinities count among them when the schema
    has doubles. A double ``value`` is a number or the name of one of these three; a
    text ``value`` takes everything. What doesn't fit is null."""

    def get(name: str, kind: str) -> Column:
        return F.try_variant_get(sealed, f"$[0].{name}", kind)

    fields = []
    for field in schema.fields:
        name, kind = field.name, field.dataType
        value = get(name, kind.simpleString())
        if isinstance(kind, MapType):
            shapes = {StringType(): STRING_MAP, FloatType(): NUMBER_MAP, DoubleType(): DOUBLE_MAP}
            value = F.when(get(name, "string").rlike(shapes[kind.valueType]), value)
        elif isinstance(kind, DoubleType):
            value = F.when(F.to_json(get(name, "variant")).rlike(r'\A(-?[0-9]|"(NaN|-?Infinity)"\z)'), value)
        fields.append(value.alias(name))
    return F.struct(*fields)


def decimal_text_to_double(text: Column) -> Column:
    """The double that ``text`` spells as a decimal number, NaN or Infinity;
    null for any other text (hex floats, type suffixes and words included)."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def whole_number(text: Column) -> Column:
    """``text`` read as a whole number (``"161"`` or ``"161.0"``), else null."""
    digits = F.regexp_extract(text, r"^[+-]?[0-9]+", 0)
    return F.when(text.rlike(_WHOLE_TEXT), digits.try_cast("bigint"))
