"""Parsing of receiver snapshot documents.

The collector writes either JSON or the Python ``repr`` of the decoded JSON
(single-quoted strings, bare ``True``/``False``/``None``). Both are accepted as
"lax JSON". Parsing runs entirely in the JVM:

1. Bare Python words outside strings become JSON literals. A tokenizer regex
   splits the text into quoted strings and the rest; only the rest is edited.
   Python's own escapes in strings become JSON escapes. Documents without such
   words or escapes skip this step.
2. Jackson (``from_json`` with single quotes allowed) reads ``[doc, 0]``. The
   wrapper makes trailing text or a second document a syntax error, which a
   bare parse would ignore. The first element comes back as standard JSON text.
3. That text becomes a VARIANT, from which fields are read with their JSON
   types intact (a number stays distinguishable from a string holding one). Of
   repeated keys the last one counts, once ``accept_repeated_keys`` has set the session.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from aerolake.schema import ELEMENT_FLAG_KEYS, ELEMENT_LIST_KEYS, ELEMENT_TEXT_KEYS

# A quoted string in either quote style, a run of unquoted text, or a lone quote.
_TOKEN = r"""'[^'\\]*(?:\\.[^'\\]*)*'|"[^"\\]*(?:\\.[^"\\]*)*"|[^'"]+|['"]"""
_PY_WORDS = ("True", "False", "None")
# An escape that Python writes and JSON lacks, after any escaped backslashes: \xa0 or \'.
_PY_BYTE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
_PY_QUOTE = r"(?<!\\)((?:\\\\)*)\\'"
_SENTINEL = "0"
_JACKSON = {
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def _contains_any(text: Column, parts: tuple[str, ...]) -> Column:
    """A plain search, several times faster over a whole body than a pattern."""
    return reduce(or_, (F.contains(text, F.lit(part)) for part in parts))


def python_words_to_json(text: Column) -> Column:
    """Replace bare True/False/None outside quoted strings with JSON literals."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)

    def fix(tok: Column) -> Column:
        words = F.regexp_replace(tok, r"\bTrue\b", "true")
        words = F.regexp_replace(words, r"\bFalse\b", "false")
        words = F.regexp_replace(words, r"\bNone\b", "null")
        return F.when(F.substring(tok, 1, 1).isin("'", '"'), tok).otherwise(words)

    fixed = F.array_join(F.transform(tokens, fix), "")
    return F.when(_contains_any(text, _PY_WORDS) & text.rlike(rf"\b(?:{'|'.join(_PY_WORDS)})\b"), fixed).otherwise(text)


def python_escapes_to_json(text: Column) -> Column:
    """Write the escapes that only Python knows as JSON's unicode escapes."""
    fixed = F.regexp_replace(F.regexp_replace(text, _PY_BYTE, r"$1\\u00$2"), _PY_QUOTE, r"$1\\u0027")
    return F.when(_contains_any(text, ("\\x", "\\'")), fixed).otherwise(text)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects hold a key twice, as JSON does; Spark refuses them by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def jackson_array(text: Column) -> Column:
    """Jackson's reading of ``[text, 0]``: two elements exactly when text is one JSON value."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("\n," + _SENTINEL + "]")), "array<string>", _JACKSON)


def object_text(wrapped: Column) -> Column:
    """Standard JSON text of the wrapped value when it is an object, else NULL."""
    first = F.get(wrapped, 0)
    ok = (F.size(wrapped) == 2) & (F.get(wrapped, 1) == F.lit(_SENTINEL)) & F.startswith(first, F.lit("{"))
    return F.when(ok, first)


def canonical_json(body: Column) -> Column:
    """Standard JSON text of a lax JSON object, or NULL when the body is not one.

    Whitespace around the object is allowed; arrays, scalars, truncated text and
    trailing text are not.
    """
    return object_text(jackson_array(python_escapes_to_json(python_words_to_json(body))))


def parse_document(body: Column) -> Column:
    """VARIANT of a lax JSON object, NULL when the body is not a valid object."""
    return F.try_parse_json(canonical_json(body))


def is_number(v: Column) -> Column:
    """True when a VARIANT value is a JSON number (not a string holding one)."""
    return F.schema_of_variant(v).rlike(_NUMERIC_TYPES)


def snapshot_time(doc: Column) -> Column:
    """Event time from the top-level ``now`` (epoch seconds), rounded half away from zero.

    NULL when ``now`` is absent, null, or not a number; a string is not a number.
    Every number that a timestamp can hold counts, such as milliseconds sent as
    seconds, which give a year far ahead.
    """
    now = F.try_variant_get(doc, "$.now", "variant")
    secs = F.try_variant_get(doc, "$.now", "decimal(38,9)")
    rounded = F.round(secs, 0).cast("decimal(38,0)")
    storable = rounded.between(-9_223_372_036_854, 9_223_372_036_854)  # microseconds in 64 bits
    return F.when(is_number(now) & storable, F.timestamp_seconds(rounded.cast("bigint")))


def _element_type() -> str:
    """An aircraft element as Spark reads it from a VARIANT: text leaves and two lists."""
    texts = [f"`{k}`: string" for k in (*ELEMENT_TEXT_KEYS, *ELEMENT_FLAG_KEYS)]
    return f"struct<{', '.join([*texts, *(f'`{k}`: array<string>' for k in ELEMENT_LIST_KEYS)])}>"


def element_struct(e: Column) -> Column:
    """One aircraft element as a struct of text leaves, two lists and two presence flags.

    Numbers come back as their decimal text, strings as written. A non-object
    element gives all NULLs.
    """
    fields = [e[k].alias(k) for k in (*ELEMENT_TEXT_KEYS, *ELEMENT_LIST_KEYS)]
    return F.struct(*fields, *(e[k].isNotNull().alias(k) for k in ELEMENT_FLAG_KEYS))


def aircraft_elements(doc: Column) -> Column:
    """The snapshot's aircraft list as an array of element structs; NULL unless a list.

    One cast reads all fields of an element in a single pass over its keys.
    """
    return F.transform(F.try_variant_get(doc, "$.aircraft", f"array<{_element_type()}>"), element_struct)
