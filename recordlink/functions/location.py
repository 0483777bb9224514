"""Column expressions for the ``location`` text of contact-profile documents.

A document's ``location`` is free-form text. Only text whose first character
is ``[`` (no trimming) and that is one valid JSON array of objects or nulls
yields location elements. Each element becomes ``city``, ``country``,
``state`` and ``original_location`` (from the key ``default``); keys are
case-sensitive, missing keys and null values give NULL, other keys are
ignored, and numbers, booleans or objects become their compact JSON text.

All expressions are built-in Spark functions, so parsing runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOCATION_ELEMENT = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("default", T.StringType()),
])
LOCATION_ARRAY = T.ArrayType(LOCATION_ELEMENT)

# Strict JSON: the parser must not accept single-quoted strings or NaN/Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Output columns of one location element, in order, and their JSON keys.
ELEMENT_FIELDS = [
    ("city", "city"),
    ("country", "country"),
    ("state", "state"),
    ("original_location", "default"),
]
LOCATION_COLUMNS = [name for name, _ in ELEMENT_FIELDS]

# One or more characters with the Unicode White_Space property.
WHITE_SPACE = r"\p{IsWhite_Space}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def looks_like_json_array(location: str | Column = "location") -> Column:
    """True when the first character is ``[``; False for NULL or empty text."""
    return F.coalesce(F.substring(_col(location), 1, 1) == F.lit("["), F.lit(False))


# The location text is parsed as the first item of an outer array whose second
# item is a sentinel. Spark's JSON parser stops after the first complete value,
# so text after the closing bracket ("[..][..]", "[..]]") would otherwise be
# ignored; here the parser must read past the whole text to reach the sentinel.
# Text that is more than one array adds items or is no valid array content, such
# as the fields of an object.
_SENTINEL = "\u0001end"
_WRAPPED = T.ArrayType(LOCATION_ARRAY)
_WRAP_OPEN = "["
_WRAP_CLOSE = ',[{"city":"\\u0001end"}]]'


def wrapped_parse(location: str | Column = "location") -> Column:
    """The location text parsed inside the outer array: its own array, then the sentinel."""
    return F.from_json(F.concat(F.lit(_WRAP_OPEN), _col(location), F.lit(_WRAP_CLOSE)), _WRAPPED, STRICT_JSON)


def array_from_wrapped(wrapped: Column, starts_with_bracket: Column) -> Column:
    """The array of a ``wrapped_parse`` result; NULL unless the text starts with ``[``
    and was one whole array."""
    last = F.get(F.get(wrapped, F.lit(1)), F.lit(0)).getField("city")
    return F.when(starts_with_bracket & (F.size(wrapped) == 2) & (last == F.lit(_SENTINEL)), F.get(wrapped, F.lit(0)))


def parse_location_array(location: str | Column = "location") -> Column:
    """Typed ``array<struct<city,country,state,default>>`` or NULL.

    NULL when the text is NULL, does not start with ``[``, or is not exactly
    one valid JSON array of objects or nulls (white space may follow it).
    """
    return array_from_wrapped(wrapped_parse(location), looks_like_json_array(location))


def element_count(location: str | Column = "location") -> Column:
    """Number of location elements the text yields; 0 when it yields none."""
    return F.coalesce(F.size(parse_location_array(location)), F.lit(0))


def location_elements(df: DataFrame, keep: list[str], location: str = "location",
                      pos: str | None = "pos") -> DataFrame:
    """One row per location element of each input row, with ``keep`` columns.

    The text is parsed once per row into a column, and the array is exploded
    from that column; rows that yield no elements produce no output.
    """
    elem, parsed, is_array = "_location_element", "_location_parsed", "_location_is_array"
    staged = df.select(*keep, wrapped_parse(location).alias(parsed),
                       looks_like_json_array(location).alias(is_array))
    gen = F.posexplode(array_from_wrapped(F.col(parsed), F.col(is_array))).alias(pos or "_pos", elem)
    exploded = staged.select(*keep, gen)
    fields = [F.col(elem).getField(key).alias(name) for name, key in ELEMENT_FIELDS]
    out = [*keep] + ([pos] if pos else []) + fields
    return exploded.select(*[F.col(c) if isinstance(c, str) else c for c in out])


def leading_json_after_space(location: str | Column = "location") -> Column:
    """True when the text starts with white space followed by ``[`` or ``{``."""
    return F.coalesce(_col(location).rlike(rf"^{WHITE_SPACE}+[\[{{]"), F.lit(False))


def location_shape(location: str | Column = "location") -> Column:
    """Classify location text by the first shape that applies.

    ``null``, ``empty``, ``array`` (yields at least one element),
    ``empty_array`` (starts with ``[`` and parses to no items), ``bad_array``
    (starts with ``[`` but does not parse), ``object`` (starts with ``{``),
    ``padded_json`` (white space, then ``[`` or ``{``) and ``text``.
    """
    loc = _col(location)
    parsed = parse_location_array(loc)
    return (
        F.when(loc.isNull(), "null")
        .when(F.length(loc) == 0, "empty")
        .when(F.size(parsed) > 0, "array")
        .when(F.size(parsed) == 0, "empty_array")
        .when(looks_like_json_array(loc), "bad_array")
        .when(F.substring(loc, 1, 1) == "{", "object")
        .when(leading_json_after_space(loc), "padded_json")
        .otherwise("text")
    )


def quarantine_reason(location: str | Column = "location") -> Column:
    """Why a document's location looks like JSON but cannot be used, else NULL."""
    loc = _col(location)
    return (
        F.when(looks_like_json_array(loc) & parse_location_array(loc).isNull(), "malformed_array")
        .when(F.substring(loc, 1, 1) == "{", "object")
        .when(leading_json_after_space(loc), "leading_space")
    )
