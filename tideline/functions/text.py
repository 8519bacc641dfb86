"""String expressions with JVM semantics, built from Spark SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters String.trim() removes on the JVM: every code point up to U+0020.
_CONTROL = "".join(chr(c) for c in range(0x21))


def utf8_text(col: Column | str) -> Column:
    """Decode a binary column as UTF-8 text; null stays null.

    Bytes that are no valid UTF-8 become U+FFFD, so one bad record can't stop a
    job.
    """
    return F.make_valid_utf8((F.col(col) if isinstance(col, str) else col).cast("string"))


def valid_utf8_text(col: Column | str) -> Column:
    """As ``utf8_text``, but null where any byte is invalid."""
    return F.try_validate_utf8((F.col(col) if isinstance(col, str) else col).cast("string"))


def strip_control(col: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (tabs, spaces, ...).

    Spark's ``trim`` removes only spaces; ``btrim`` with the full set of
    control characters does the JVM's job without a regex.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(_CONTROL))


def is_decimal(text: Column) -> Column:
    """``[+-]?(digits[.digits?] | .digits)``, tested without a regex.

    With the digits removed, what is left must be at most a leading sign and
    one point, and at least one digit must have been removed.
    """
    rest = F.translate(text, "0123456789", "")
    sign = F.substring(rest, 1, 1).isin("+", "-")
    return (rest.isin("", ".", "+", "-", "+.", "-.")
            & (~sign | (F.substring(text, 1, 1) == F.substring(rest, 1, 1)))
            & (F.length(text) > F.length(rest)))


def _jvm_split(col: Column, sep: str, trailing: str) -> Column:
    # java.lang.String.split keeps leading and inner empty tokens and drops
    # trailing ones; Spark's split keeps them all.  Strip trailing
    # separators first.  An empty string has no match and yields [""]; a
    # non-empty string of separators only yields [].
    stripped = F.regexp_replace(col, trailing, "")
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, sep, -1)))


def split_on_space(col: Column | str) -> Column:
    """Tokens of ``col`` split on the single character U+0020, JVM rules."""
    c = F.col(col) if isinstance(col, str) else col
    return _jvm_split(c, " ", r" +\z")


def split_on_whitespace(col: Column | str) -> Column:
    """Tokens of ``col`` split on runs of ASCII whitespace (``\\s+``), JVM rules."""
    c = F.col(col) if isinstance(col, str) else col
    return _jvm_split(c, r"\s+", r"\s+\z")


# A noncharacter of Unicode: no text that is exchanged holds it.
_MARK = "\ufdd0"
_QUOTED = r'"(?:[^"\\]++|\\.)*+"'
_WHOLE = r"(?:[1-9][0-9]*+|0)(?![0-9.eE])"
_OTHER = rf'(?:[^"0-9\-]++|{_QUOTED}|{_WHOLE}|-[1-9][0-9]*+(?![0-9.eE]))*+'
_FRACTION = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+\-]?[0-9]++)?"


def keep_number_text(json: Column) -> Column:
    """JSON in which numbers that Spark would write anew (``1.50``, ``1e3``, ``-0``) are marked texts.

    Read values of the result through ``number_text``.  Whole numbers keep their
    digits in Spark and stay numbers.  Invalid JSON stays invalid.
    """
    number = rf"(?s)\G({_OTHER})({_FRACTION})(?=[\s,\]}}]|\z)"
    return F.regexp_replace(json, number, f'$1"{_MARK}$2{_MARK}"')


def number_text(value: Column) -> Column:
    """A value read from ``keep_number_text`` as the JSON had it, numbers inside objects and arrays included."""
    return F.regexp_replace(value, f'"{_MARK}|{_MARK}"|{_MARK}', "")
