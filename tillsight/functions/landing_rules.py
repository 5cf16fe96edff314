"""Load rules for one line of a till CSV file, as column expressions.

Every rule takes the field text (a string column, NULL when blank or absent)
and returns either the typed value or NULL when the text breaks the rule. The
reason order for a failing line is: bad_product, bad_id, bad_date, bad_items,
bad_cost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BIGINT = 9223372036854775807
MAX_UINT32 = 4294967295

# A Python string literal in single or double quotes, with backslash escapes. The
# possessive quantifiers never step back, so a list may be as long as it likes.
_QUOTED = r"""(?:'[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+)*+'|"[^"\\\r\n]*+(?:\\.[^"\\\r\n]*+)*+")"""
_LIST_LITERAL = (
    r"^[ \t]*+\[[ \t]*+(?:" + _QUOTED + r"[ \t]*+(?:,[ \t]*+" + _QUOTED + r"[ \t]*+)*+(?:,[ \t]*+)?+)?+\][ \t]*+$"
)
_STRING_LITERAL = r"^[ \t]*" + _QUOTED + r"[ \t]*$"
_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
_DIGITS = r"^[0-9]+$"
_MONEY = r"^[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2})$"

# Escapes that stand for one character, and those that give its number.
_ESCAPED = {"n": "\n", "t": "\t", "r": "\r", "a": "\a", "b": "\b", "f": "\f", "v": "\v", "\\": "\\", "'": "'", '"': '"'}
_PIECES = r"[^\\]++|\\N\{[^}]*\}|\\x[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\[0-7]{1,3}|\\."
# Escapes that are no valid literal: too few digits, or no character.
_BAD_ESCAPE = (
    r"^[^\\]*+(?:\\[^xuUN][^\\]*+|\\x[0-9A-Fa-f]{2}[^\\]*+|\\u(?![dD][89A-Fa-f])[0-9A-Fa-f]{4}[^\\]*+"
    r"|\\U(?!0000[dD][89A-Fa-f])(?:000|0010(?=[0-9A-Fa-f]{4}))[0-9A-Fa-f]{4,5}[^\\]*+"
    r"|\\N\{[^}]++\}[^\\]*+)*+\\[xuUN]"
)


def _character(hexadecimal: Column) -> Column:
    return F.decode(F.unhex(F.lpad(hexadecimal, 8, "0")), "UTF-32")


def _named_character(piece: Column) -> Column:
    r"""The character of an escape such as ``\N{DEGREE SIGN}``; NULL if Java knows none of that name."""
    name = F.substring(piece, F.lit(4), F.length(piece) - F.lit(4))
    code = F.try_reflect(F.lit("java.lang.Character"), F.lit("codePointOf"), name)
    return _character(F.hex(code.cast("long")))


def _unescape(piece: Column) -> Column:
    out = F.when(piece.startswith(r"\N"), _named_character(piece))
    out = out.when(piece.rlike(r"^\\[xuU]."), _character(F.substring(piece, F.lit(3), F.lit(8))))
    out = out.when(piece.rlike(r"^\\[0-7]"), _character(F.conv(F.substring(piece, F.lit(2), F.lit(3)), 8, 16)))
    for letter, character in _ESCAPED.items():
        out = out.when(piece == F.lit("\\" + letter), F.lit(character))
    return out.otherwise(piece)


def _unquote(token: Column) -> Column:
    inner = F.substring(token, F.lit(2), F.length(token) - F.lit(2))
    pieces = F.regexp_extract_all(inner, F.lit(_PIECES), F.lit(0))
    return F.when(inner.contains("\\"), F.array_join(F.transform(pieces, _unescape), "")).otherwise(inner)


def product_text(raw: Column) -> Column:
    """Flat product text from a list literal or a single string literal.

    ``['Milk', "Baker's Yeast"]`` gives ``Milk, Baker's Yeast``; ``[]`` gives
    ``''``; ``'Tea'`` gives ``Tea``. Escapes become the characters they stand
    for. Anything else (blank, unquoted words, numbers, tuples, escapes that
    name no character) gives NULL.
    """
    tokens = F.regexp_extract_all(raw, F.lit(_QUOTED), 0)
    names = F.filter(F.regexp_extract_all(raw, F.lit(_PIECES), F.lit(0)), lambda piece: piece.startswith(r"\N"))
    unknown = F.exists(names, lambda piece: _named_character(piece).isNull())
    as_list = F.array_join(F.transform(tokens, _unquote), ", ")
    single = _unquote(F.trim(raw, F.lit(" \t")))
    return (
        F.when(raw.contains("\\") & raw.rlike(_BAD_ESCAPE), F.lit(None))
        .when(raw.contains(r"\N") & unknown, F.lit(None))
        .when(raw.rlike(_LIST_LITERAL), as_list)
        .when(raw.rlike(_STRING_LITERAL), single)
    )


def plain_integer(raw: Column, max_value: int) -> Column:
    """A plain run of digits from 0 to ``max_value`` as bigint, else NULL."""
    as_decimal = raw.try_cast("decimal(38,0)")
    return F.when(
        raw.rlike(_DIGITS) & (as_decimal <= F.lit(max_value)), as_decimal.cast("long")
    )


def transaction_id(raw: Column) -> Column:
    return plain_integer(raw, MAX_BIGINT)


def total_items(raw: Column) -> Column:
    return plain_integer(raw, MAX_UINT32)


def total_cost(raw: Column) -> Column:
    """A number with at most two decimals as decimal(12,2), else NULL."""
    return F.when(raw.rlike(_MONEY), raw.try_cast("decimal(12,2)"))


def sale_time(raw: Column) -> Column:
    """``y-m-d h:m:s`` with one- or two-digit fields and a real time, else NULL."""
    parts = [F.regexp_extract(raw, _DATE, i).try_cast("int") for i in range(1, 7)]
    y, mo, d, h, mi, s = parts
    ts = F.try_make_timestamp_ntz(y, mo, d, h, mi, s)
    return F.when(raw.rlike(_DATE) & (s < 60) & (mi < 60) & (h < 24), ts)


def discount_flag(raw: Column) -> Column:
    """True only for the exact text ``True``."""
    return F.coalesce(raw == F.lit("True"), F.lit(False))


def promotion_text(raw: Column) -> Column:
    """A blank or missing promotion becomes ``''``."""
    return F.coalesce(raw, F.lit(""))


def first_failure(product: Column, tid: Column, ts: Column, n_items: Column, cost: Column) -> Column:
    """Name of the first broken rule, or NULL for a good line."""
    return (
        F.when(product.isNull(), F.lit("bad_product"))
        .when(tid.isNull(), F.lit("bad_id"))
        .when(ts.isNull(), F.lit("bad_date"))
        .when(n_items.isNull(), F.lit("bad_items"))
        .when(cost.isNull(), F.lit("bad_cost"))
    )
