"""Positional list literals and header dict literals carried by row messages.

A row message's value is a list literal such as ``['2022-01-01T17:00:00', 3,
'Val d\\'Aosta', 45.7, 7.3, 12, ...]``: quoted strings (single or double quotes,
backslash escapes), integers and decimal numbers.  It is read as data with
regular expressions and casts that run inside the JVM, never evaluated.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

# Escapes that stand for one character by number; a surrogate is no character.
NUMBERED_ESCAPE = (
    r"x[0-9a-fA-F]{2}"
    r"|u(?![dD][89a-fA-F])[0-9a-fA-F]{4}"
    r"|U(?:0000(?![dD][89a-fA-F])|000[1-9a-fA-F]|0010)[0-9a-fA-F]{4}"
)
# Any other character may follow a backslash, but for those that begin a longer escape.
ESCAPE_PATTERN = rf"\\(?:{NUMBERED_ESCAPE}|[^xuUN])"
# One field of a list literal: a single- or double-quoted string with backslash
# escapes, or a number (optional sign, digits, optional fraction and exponent).
FIELD_PATTERN = (
    rf"'(?:[^'\\]|{ESCAPE_PATTERN})*+'"
    rf'|"(?:[^"\\]|{ESCAPE_PATTERN})*+"'
    r"|[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)
# A missing value and numbers that are not finite, in messages whose producer and consumer agree on them.
MISSING = "None"
NOT_FINITE = "NaN|-?Infinity"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# How the inside of a list literal reads as a line of comma-separated values.
LINE_OPTIONS = {
    "quote": "'", "nullValue": MISSING, "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true",
}

# Header dict literal: {'table': T, 'cols': [...], 'dtype': {col: type}}.
_TEXT = rf"(?:'(?:[^'\\]|{ESCAPE_PATTERN})*+'|\"(?:[^\"\\]|{ESCAPE_PATTERN})*+\")\s*+"
_TEXTS = rf"\[\s*+(?:{_TEXT}(?:,\s*+{_TEXT})*+)?\]"
_PAIRS = rf"\{{\s*+(?:{_TEXT}:\s*+{_TEXT}(?:,\s*+{_TEXT}:\s*+{_TEXT})*+)?\}}"
_ITEM = rf"{_TEXT}:\s*+(?:{_TEXT}|{_TEXTS}|{_PAIRS})\s*+"
HEADER_PATTERN = rf"^\{{\s*+{_ITEM}(?:,\s*+{_ITEM})*+\}}\z"
HEADER_SCHEMA = "struct<table:string, cols:array<string>, dtype:map<string,string>>"
# Column types a header may declare, as the Spark types they create.
HEADER_TYPES = {"int64": "bigint", "Int64": "bigint", "float64": "double", "object": "string"}


def list_fields(value: Column, missing: bool = False) -> Column:
    """The raw field tokens of a well-formed list literal, else null."""
    field = f"{FIELD_PATTERN}|{MISSING}|{NOT_FINITE}" if missing else FIELD_PATTERN
    whole = rf"^\[\s*+(?:(?:{field})(?:\s*+,\s*+(?:{field}))*+)?\s*+\]\z"
    return F.when(value.rlike(whole), F.regexp_extract_all(value, F.lit(field), 0))


_PIECE_PATTERN = rf"\\(?:{NUMBERED_ESCAPE}|[0-7]{{1,3}}|[\s\S])|[^\\]+"
_CONTROL_ESCAPES = {"n": "\n", "r": "\r", "t": "\t", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "\n": ""}


def _unescape_piece(piece: Column) -> Column:
    """One escape as the text it stands for; other text, and a backslash before any other character, stay."""
    after = F.substring(piece, 2, 1)
    by_number = F.when(after.isin("x", "u", "U"), F.substring(piece, F.lit(3), F.length(piece))).when(
        after.between("0", "7"), F.conv(F.substring(piece, F.lit(2), F.length(piece)), 8, 16)
    )
    character = F.decode(F.unhex(F.lpad(by_number, 8, "0")), "UTF-32")
    out = F.when(~piece.startswith("\\"), piece).when(after.isin("\\", "'", '"'), after)
    for name, text in _CONTROL_ESCAPES.items():
        out = out.when(after == name, F.lit(text))
    return out.when(by_number.isNotNull(), character).otherwise(piece)


def _unescape(body: Column) -> Column:
    pieces = F.regexp_extract_all(body, F.lit(_PIECE_PATTERN), 0)
    return F.when(body.contains("\\"), F.array_join(F.transform(pieces, _unescape_piece), "")).otherwise(body)


def is_quoted(token: Column) -> Column:
    return token.startswith("'") | token.startswith('"')


def field_text(token: Column) -> Column:
    """A field as text: strings unquoted and unescaped, numbers as written."""
    body = F.substring(token, F.lit(2), F.length(token) - 2)
    return F.when(is_quoted(token), _unescape(body)).otherwise(token)


def typed_field(token: Column, spark_type: str) -> Column:
    """A field converted to a column type, or null when it is missing or does not fit the type."""
    if spark_type == "string":
        return F.when(token != MISSING, field_text(token))
    if spark_type == "bigint":
        return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))
    if spark_type == "double":
        return F.when(token.rlike(rf"{NUMBER_PATTERN}|^(?:{NOT_FINITE})\z"), token.try_cast("double"))
    raise ValueError(f"unsupported field type {spark_type!r}")


_TOKEN_PATTERNS = {
    "string": f"(?:{FIELD_PATTERN})",
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}


# The fields of nearly all rows: strings without escapes and integers too short to overflow a bigint.
_PLAIN_PATTERNS = _TOKEN_PATTERNS | {"string": r"'[^'\\]*+'", "bigint": r"[+-]?[0-9]{1,18}+"}


def row_pattern(schema: StructType, missing: bool = False, tokens: dict[str, str] = _TOKEN_PATTERNS) -> str:
    """One regular expression accepting exactly the list literals that decode into ``schema``."""
    extra = {"double": f"|{MISSING}|{NOT_FINITE}"} if missing else {}
    empty = f"|{MISSING}" if missing else ""
    sep = r"\s*+,\s*+"
    kinds = [_type_name(f.dataType) for f in schema.fields]
    fields = sep.join(f"(?:{tokens[kind]}{extra.get(kind, empty)})" for kind in kinds)
    return rf"^\[\s*+{fields}\s*+\]\z"


def row_valid(value: Column, schema: StructType, missing: bool = False) -> Column:
    """True when a list literal decodes into ``schema``: one regex for plain rows, for others a second one and
    a range check on integers long enough to overflow a bigint.  ``missing`` accepts missing values."""
    shaped = value.rlike(row_pattern(schema, missing))
    in_range = F.when(value.rlike(r"[0-9]{19}"), _typed_not_null(value, schema, missing)).otherwise(F.lit(True))
    plain = value.rlike(row_pattern(schema, missing, _PLAIN_PATTERNS))
    return F.when(plain, F.lit(True)).otherwise(F.coalesce(shaped & in_range, F.lit(False)))


def _typed_not_null(value: Column, schema: StructType, missing: bool) -> Column:
    tokens = list_fields(value, missing)
    ok = F.lit(True)
    for i, f in enumerate(schema.fields):
        token = F.get(tokens, i)
        ok = ok & ((token == MISSING) | typed_field(token, _type_name(f.dataType)).isNotNull())
    return ok


def decode_columns(
    df: DataFrame, value: str, schema: StructType, keep: list[str], missing: bool = False
) -> DataFrame:
    """``keep`` columns, ``valid`` and the typed ``schema`` columns (null when invalid).

    The field tokens are extracted once per row in an inner projection and the
    typed columns read them from there.
    """
    tokenized = df.select(
        *keep,
        row_valid(F.col(value), schema, missing).alias("valid"),
        list_fields(F.col(value), missing).alias("_tokens"),
    )
    typed = [
        F.when(F.col("valid"), typed_field(F.get(F.col("_tokens"), i), _type_name(f.dataType))).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    return tokenized.select(*keep, "valid", *typed)


def valid_rows(df: DataFrame, value: str, schema: StructType, keep: list[str], missing: bool = False) -> DataFrame:
    """``keep`` and the typed ``schema`` columns of the rows whose literal decodes.

    A row's literal is checked once, as a whole; its fields need no further checks.
    """
    return typed_rows(df.where(row_valid(F.col(value), schema, missing)), value, schema, keep, missing)


def typed_rows(df: DataFrame, value: str, schema: StructType, keep: list[str], missing: bool = False) -> DataFrame:
    """``keep`` and the typed ``schema`` columns of rows whose literals are all valid (see :func:`row_valid`).

    A literal without escapes, double quotes and line breaks is a line of comma-separated values and read as such.
    """
    text = F.col(value)
    special = reduce(or_, [text.contains(mark) for mark in ("\\", '"', "\n", "\r", f"'{MISSING}'")])
    line = F.substring(text, F.lit(2), F.length(text) - 2)
    types = ", ".join(f"`{f.name}` {_type_name(f.dataType)}" for f in schema.fields)
    field = f"{FIELD_PATTERN}|{MISSING}|{NOT_FINITE}" if missing else FIELD_PATTERN
    tokenized = df.select(
        *keep,
        F.when(~special, F.from_csv(line, types, LINE_OPTIONS)).alias("_line"),
        F.when(special, F.regexp_extract_all(text, F.lit(field), 0)).alias("_tokens"),
    )
    typed = []
    for i, f in enumerate(schema.fields):
        token, kind = F.get(F.col("_tokens"), i), _type_name(f.dataType)
        other = typed_field(token, kind) if kind == "string" else token.try_cast(kind)
        typed.append(F.coalesce(F.col("_line")[f.name], other).alias(f.name))
    return tokenized.select(*keep, *typed)


def _type_name(dtype) -> str:
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, LongType):
        return "bigint"
    if isinstance(dtype, DoubleType):
        return "double"
    raise ValueError(f"unsupported column type {dtype}")


def _quoted(text: Column) -> Column:
    escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("'"), F.lit("\\'"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    escaped = F.replace(escaped, F.lit("\t"), F.lit("\\t"))
    return F.concat(F.lit("'"), F.when(text.rlike(r"[\\'\n\r\t]"), escaped).otherwise(text), F.lit("'"))


def encode_field(c: Column, dtype) -> Column:
    """One value as list-literal text; a missing value is written ``None``, others ``NaN``, ``Infinity`` or ``-Infinity``."""
    if isinstance(dtype, StringType):
        text = _quoted(c)
    else:
        # Doubles cast to text with enough digits to parse back to the same bits.
        text = c.cast("string")
    return F.coalesce(text, F.lit(MISSING))


def encode_list(schema: StructType) -> Column:
    """The list literal of a row's values in column order."""
    parts = [encode_field(F.col(f.name), f.dataType) for f in schema.fields]
    return F.concat(F.lit("["), F.concat_ws(", ", *parts), F.lit("]"))


def header_literal(table: str, schema: StructType) -> str:
    """The header dict literal announcing a table and its column types."""
    back = {"bigint": "int64", "double": "float64", "string": "object"}
    cols = ", ".join(f"'{f.name}'" for f in schema.fields)
    dtypes = ", ".join(f"'{f.name}': '{back[_type_name(f.dataType)]}'" for f in schema.fields)
    return f"{{'table': '{table}', 'cols': [{cols}], 'dtype': {{{dtypes}}}}}"


def parse_header(value: Column) -> Column:
    """The header struct (table, cols, dtype) of a dict literal, null when malformed."""
    parsed = F.from_json(value, HEADER_SCHEMA, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    named = parsed["table"].isNotNull() & parsed["cols"].isNotNull() & parsed["dtype"].isNotNull()
    typed = F.forall(parsed["cols"], lambda c: F.element_at(parsed["dtype"], c).isin(*HEADER_TYPES))
    return F.when(value.rlike(HEADER_PATTERN) & named & typed, parsed)


def header_type(dtype_name: Column) -> Column:
    out = None
    for k, v in HEADER_TYPES.items():
        out = (F.when(dtype_name == k, F.lit(v)) if out is None else out.when(dtype_name == k, F.lit(v)))
    return out
