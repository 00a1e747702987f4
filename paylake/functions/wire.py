"""Decoding of JSON message payloads under a fixed wire schema.

``from_json`` does most of the work: it yields null fields for absent keys and
JSON nulls, keeps the JSON text of non-string values in string fields, nulls a
wrongly typed field while keeping the others, and nulls every field on a
syntax error. Three gaps are closed here with cheap column expressions:

* Spark also reads the *strings* "NaN" and "Infinity" into double fields. Only
  the bare tokens are numbers, so a non-finite double whose key is followed by
  a quote in the raw text is nulled. The test runs only for non-finite values.
* Spark stops after the first JSON value, so ``{...} junk`` would decode. The
  payload is therefore parsed as the first of two elements of an array whose
  last one is a mark: only a payload that is one whole value leaves it second.
* Spark writes a number found in a string field anew, so ``12.50`` would become
  ``12.5`` and two ids would be one. Where the result looks like such a number,
  its spelling is taken from the raw text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = "_end_of_payload"
_JSON_SPACE = " \t\r\n"
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
#: How Spark writes numbers whose spelling may have been another.
_REWRITTEN_NUMBER = r'^(?:-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|0|"NaN"|"-?Infinity")$'
#: Objects and arrays inside the payload are skipped up to this depth when a number's spelling is sought.
_NESTING = 4


def is_one_object(text: Column) -> Column:
    """True when the text, apart from JSON white space, starts with '{' and ends with '}'."""
    space = F.lit(_JSON_SPACE)
    return F.coalesce(F.ltrim(text, space).startswith("{") & F.rtrim(text, space).endswith("}"), F.lit(False))


def raw_text(value: Column) -> Column:
    """The payload bytes read as UTF-8 text."""
    return value.cast("string")


def number_spelling(text: Column, field: str) -> Column:
    """The number that a JSON object holds under ``field``, as written; empty if there is another value.

    All strings go first, apart from the field's own name, then nested objects
    and arrays, so that nothing inside them is taken for the field.
    """
    name = f'"{re.escape(field)}"'
    left = F.regexp_replace(text, rf"({name}[ \t\r\n]*:)|{_JSON_STRING}", "$1")
    left = F.regexp_replace(left, r"^[ \t\r\n]*\{", "")
    left = F.reduce(F.sequence(F.lit(1), F.lit(_NESTING)), left, lambda rest, _: F.regexp_replace(rest, r"[\[{][^\[\]{}]*[\]}]", ""))
    return F.regexp_extract(left, rf"(?s).*{name}[ \t\r\n]*:[ \t\r\n]*([-+.0-9A-Za-z]*)", 1)


def decode_wire(frame: DataFrame, text: str, schema: T.StructType, keep: list[str], verdict: str | None = None) -> DataFrame:
    """``keep`` columns, the text column and one column per wire field.

    ``verdict`` names a further column that tells whether the text is one whole
    JSON object; where it isn't, all fields are null.

    The payload is parsed once per row: the parsed struct is turned into
    columns by ``inline`` over a one-element array. A generator is an
    optimisation barrier, so Catalyst neither splits the parse into one
    ``from_json`` per field nor copies it into filters pushed down later.
    """
    marked = F.concat(F.lit("["), F.col(text), F.lit(f',{{"{MARK}":true}}]'))
    elements = F.from_json(marked, T.ArrayType(T.StructType([*schema.fields, T.StructField(MARK, T.BooleanType())])),
                           {"allowSingleQuotes": "false"})
    parsed = F.inline(F.array(F.struct(is_one_object(F.col(text)).alias("_object"), elements.alias("_elements"))))
    raw = frame.select(*keep, text, parsed).withColumn("_json", F.get("_elements", F.lit(0)))
    whole = F.coalesce(F.col("_object") & (F.size("_elements") == 2) & F.get("_elements", F.lit(1)).getField(MARK), F.lit(False))
    out = [] if verdict is None else [whole.alias(verdict)]
    for field in schema.fields:
        value = F.col("_json").getField(field.name)
        if isinstance(field.dataType, T.DoubleType):
            quoted = F.col(text).rlike(r'"' + re.escape(field.name) + r'"[ \t\r\n]*:[ \t\r\n]*"')
            value = F.when(F.isnan(value) | (F.abs(value) == float("inf")),
                           F.when(~quoted, value)).otherwise(value)
        if isinstance(field.dataType, T.StringType):
            spelled = number_spelling(F.col(text), field.name)
            value = F.when(value.rlike(_REWRITTEN_NUMBER), F.coalesce(F.nullif(spelled, F.lit("")), value)).otherwise(value)
        out.append(F.when(whole, value).alias(field.name))
    return raw.select(*keep, text, *out)
