"""SQL expressions for parsing raw CSV records. Arguments and return values are SQL strings."""

from __future__ import annotations

from collections.abc import Sequence

from curbside.functions.sql_text import literals

# Values treated as null. Matching is case-sensitive and applies to the entire field.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Possessive quantifiers avoid stack overflows on long fields.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',({_QUOTED_FIELD_PREFIX}"(?=,|\z)|[^,]*+)'
_FIELD_AND_COMMA = rf'(?:{_QUOTED_FIELD_PREFIX}"|(?!"))[^,]*+,'


def is_blank(line: str) -> str:
    """Check whether a line is empty or contains only spaces. Such lines are not records."""
    return f"ltrim({line}) = ''"


def ends_inside_quotes(line: str) -> str:
    """Check whether a line ends in an unterminated quoted field."""
    pattern = rf"\A(?:{_FIELD_AND_COMMA})*+{_QUOTED_FIELD_PREFIX}\z"
    return f"""(contains({line}, '"') AND {line} RLIKE r'{pattern}')"""


def quote_state_transition(line: str) -> str:
    """Return how a line changes the parser's quote state, or null if it has no effect.

    ``opens`` always ends inside quotes, ``closes`` always outside, and ``flips`` toggles the state.
    """
    remains_in_quotes = ends_inside_quotes(f"""concat('"', {line})""")
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN NULL
        WHEN {ends_inside_quotes(line)} THEN if({remains_in_quotes}, 'opens', 'flips')
        WHEN NOT {remains_in_quotes} THEN 'closes'
    END"""


def split_fields(record: str) -> str:
    """Split a record into unquoted fields, preserving its field count.

    ``from_csv`` pads or truncates records to the schema, which hides missing or extra fields.
    """
    fields = f"regexp_extract_all(concat(',', {record}), r'{_COMMA_AND_FIELD}')"
    unquoted = (
        """if(f LIKE '"%"', replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return (
        f"""if(contains({record}, '"'), transform({fields}, f -> {unquoted}), """
        f"split({record}, ','))"
    )


def has_value(field: str, null_markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Check that a field is not null, empty or a null marker. The result is never null."""
    marker_literals = literals(dict.fromkeys(["", *null_markers]))
    return f"({field} IS NOT NULL AND {field} NOT IN ({marker_literals}))"


def null_if_missing(field: str, null_markers: Sequence[str] = MISSING_MARKERS) -> str:
    return f"if({has_value(field, null_markers)}, {field}, NULL)"


def field_values(fields: str, null_markers: Sequence[str] = MISSING_MARKERS) -> str:
    """Replace missing values in an array of fields with null."""
    return f"transform({fields}, field -> {null_if_missing('field', null_markers)})"
