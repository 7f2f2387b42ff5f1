"""Text helpers shared by cleaning and labelling.

Source values are kept as text, the way the upstream stores them, so most
rules are string rules.  Each helper exists twice: ``*_sql`` returns a Spark
SQL expression over a column reference, and the plain function wraps it as
a ``Column`` with ``F.expr``.  Composing SQL text keeps a whole rule one
expression handed to the JVM at once, instead of one Python-to-JVM call per
operator, and the result is the same native expression tree: it stays
inside whole-stage code generation and its predicates reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "其他"  # "other": the fallback label of every rule

# An integer as the JVM's strict parser reads it: optional sign, ASCII digits
# and nothing else.  ``\z`` anchors at the very end (``$`` would let a
# trailing newline through).
STRICT_INT_PATTERN = r"^([+-]?[0-9]+)\z"
EXACT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# A numeric code as the lenient text-to-int cast reads it: an integer part,
# optionally followed by a dot and fraction digits that are dropped.
LENIENT_CODE_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]+)?\z"

# A decimal amount: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

JSON_END = "end of value 7f3a"
NUMBER_FIELD_PATTERN = r'"\s*:\s*-?[0-9]'
NUMBER_AFTER_STRINGS_PATTERN = r'\G((?:[^"0-9-]|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'

# Amounts are exact up to 10 decimal places and 18 places before the point.
AMOUNT_TYPE = "DECIMAL(28,10)"
TOO_FINE_PATTERN = r"\.[0-9]{10}0*[1-9]"

# Characters up to U+0020: what counts as blank, and what is trimmed from amounts.
EDGE_BLANKS_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"
BLANK_PATTERN = r"^[\x00-\x20]*\z"


# ---------------------------------------------------------------------------
# SQL text
# ---------------------------------------------------------------------------


def ref(name: str) -> str:
    """A quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def lit(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pattern(regex: str) -> str:
    """A raw SQL string literal for a regular expression (no escape processing)."""
    if "'" in regex:
        raise ValueError("patterns must not contain a single quote")
    return "r'" + regex + "'"


def present_sql(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} != '')"


def strict_int_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, {pattern(STRICT_INT_PATTERN)}, 1) AS INT)"


def lenient_code_sql(text: str) -> str:
    return f"try_cast(regexp_extract({text}, {pattern(LENIENT_CODE_PATTERN)}, 1) AS INT)"


def decimal_amount_sql(text: str) -> str:
    trimmed = f"regexp_replace({text}, {pattern(EDGE_BLANKS_PATTERN)}, '')"
    exact = f"CASE WHEN NOT {trimmed} rlike {pattern(TOO_FINE_PATTERN)} THEN try_cast({trimmed} AS {AMOUNT_TYPE}) END"
    return (f"CASE WHEN {trimmed} rlike {pattern(DECIMAL_PATTERN)} "
            f"THEN {held_sql(exact, AMOUNT_TYPE, trimmed)} END")


def held_sql(value: str, kind: str, shown: str) -> str:
    """``value``, or an error in every ANSI mode when it is NULL because ``kind`` cannot hold it."""
    return f"coalesce({value}, raise_error(concat({lit(f'{kind} cannot hold ')}, CAST({shown} AS STRING))))"


def only_spaces_sql(c: str) -> str:
    return f"(length({c}) > 0 AND trim({c}) = '')"


def day_part_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {only_spaces_sql(c)} THEN {lit(OTHER)} ELSE substring_index({c}, ' ', 1) END"


def hour_token_sql(c: str) -> str:
    return strict_int_sql(f"split_part(split_part({c}, ' ', 2), ':', 1)")


def blank_sql(c: str) -> str:
    return f"({c} IS NULL OR {c} rlike {pattern(BLANK_PATTERN)})"


def date_text_sql(ts: str) -> str:
    return f"date_format({ts}, 'yyyy-MM-dd')"


# ---------------------------------------------------------------------------
# Columns
# ---------------------------------------------------------------------------


def present(name: str) -> Column:
    """True when a text value is neither NULL nor ''.  White space counts as present."""
    return F.expr(present_sql(ref(name)))


def strict_int(name: str) -> Column:
    """Text read as a strict int (NULL when not a plain signed integer or out of range)."""
    return F.expr(strict_int_sql(ref(name)))


def lenient_code(name: str) -> Column:
    """Text code read as an int: the integer part of a plain decimal, else NULL."""
    return F.expr(lenient_code_sql(ref(name)))


def decimal_amount(name: str) -> Column:
    """Money text, trimmed of characters up to U+0020, as an exact decimal; NULL when not a number.

    An amount that ``AMOUNT_TYPE`` cannot hold exactly raises.
    """
    return F.expr(decimal_amount_sql(ref(name)))


def whole_json(text: Column, opening: str) -> Column:
    """True when the text is one JSON value that starts with ``opening``, and nothing follows it.

    Spark's parser ignores what follows a value, so the text is read as the first of two
    array elements; only a whole value leaves the second one in place.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parts = F.from_json(F.concat(F.lit("["), text, F.lit(f',"{JSON_END}"]')), "array<string>", strict)
    return F.coalesce(
        text.rlike("^[ \\t\\r\\n]*\\" + opening) & ~text.contains(JSON_END) & (F.size(parts) == 2)
        & (F.element_at(parts, -1) == JSON_END), F.lit(False))


def quoted_numbers(text: Column) -> Column:
    """JSON text with its numbers in quotes, so that reading them as text keeps every digit.

    Each match runs from the end of the one before over whole strings and anything else to the next number.
    """
    return F.regexp_replace(text, NUMBER_AFTER_STRINGS_PATTERN, '$1"$2"')


def day_part(name: str) -> Column:
    """The day part of time text: the text before the first space.

    The whole text when it has no space; '' stays ''; text of only spaces
    (U+0020; tabs are not spaces) and NULL give ``其他``.  Not validated.
    """
    return F.expr(day_part_sql(ref(name)))


def exact_time(name: str) -> Column:
    """Text written exactly yyyy-MM-dd HH:mm:ss as a wall-clock time; NULL when it is no valid time."""
    return F.expr(f"CASE WHEN {ref(name)} rlike {pattern(EXACT_TIME_PATTERN)} THEN try_cast({ref(name)} AS TIMESTAMP_NTZ) END")


def hour_token(name: str) -> Column:
    """The hour of time text: after the first space, up to the next space or colon, as int."""
    return F.expr(hour_token_sql(ref(name)))


def blank(name: str) -> Column:
    """True for NULL or text made only of characters up to U+0020."""
    return F.expr(blank_sql(ref(name)))


def date_text(name: str) -> Column:
    """A timestamp's calendar date as yyyy-MM-dd text."""
    return F.expr(date_text_sql(ref(name)))
