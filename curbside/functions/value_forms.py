"""SQL expressions for type inference and strict casts. Arguments and return values are SQL strings.

Spark's casts are too lenient for ingestion: they trim whitespace and accept ``1d`` as a number and
``Y`` as a boolean. Casts here are therefore guarded by a pattern that matches the entire value.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from curbside.functions.sql_text import literal, literals

# One bit per type, so bit_or can aggregate the types observed in a column.
INTEGER_FLAG = 1
DECIMAL_FLAG = 2
BOOLEAN_FLAG = 4
TIMESTAMP_FLAG = 8
TEXT_FLAG = 16
MISSING_FLAG = 32

_INTEGER_PATTERN = r"[+-]?\d++"
_WHOLE_NUMBER_PATTERN = r"[+-]?\d++(?:\.0*+)?"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
)
_BOOLEANS = literals(["True", "TRUE", "true", "False", "FALSE", "false"])
_INFINITY = "double('Infinity')"


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def parse_as(text: str, data_type: DataType) -> str:
    """Parse text as ``data_type``, returning null if invalid. ``1.0`` is a valid integer."""
    sql_type = data_type.simpleString()
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, IntegralType):
        digits = f"if({_matches(text, _WHOLE_NUMBER_PATTERN)}, substring_index({text}, '.', 1), NULL)"
        return f"try_cast({digits} AS {sql_type})"
    if isinstance(data_type, DoubleType):
        number = f"cast(if({_matches(text, _DECIMAL_PATTERN)}, {text}, NULL) AS double)"
        return f"if({number} > -{_INFINITY} AND {number} < {_INFINITY}, {number}, NULL)"
    if isinstance(data_type, BooleanType):
        return f"cast(if({text} IN ({_BOOLEANS}), {text}, NULL) AS boolean)"
    if isinstance(data_type, TimestampNTZType):
        return f"try_cast(if({_matches(text, _TIMESTAMP_PATTERN)}, {text}, NULL) AS timestamp_ntz)"
    return f"try_cast({text} AS {sql_type})"


def convert(value: str, source_type: DataType, target_type: DataType) -> str:
    """Cast a value to ``target_type``, returning null if lossy (e.g. 1.7 to an integer)."""
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        return parse_as(value, target_type)
    if isinstance(source_type, BooleanType) or isinstance(target_type, BooleanType):
        return parse_as(f"cast({value} AS string)", target_type)
    converted = f"try_cast({value} AS {target_type.simpleString()})"
    return f"if(try_cast({converted} AS {source_type.simpleString()}) = {value}, {converted}, NULL)"


def convert_or_fail(
    value: str, source_type: DataType, target_type: DataType, column_name: str
) -> str:
    """Like :func:`convert`, but fail the job and report the value if it cannot be converted."""
    if source_type == target_type:
        return value
    error_prefix = literal(
        f"column {column_name} is {target_type.simpleString()} and cannot hold: "
    )
    error_expr = f"raise_error(concat({error_prefix}, cast({value} AS string)))"
    return f"coalesce({convert(value, source_type, target_type)}, if({value} IS NULL, NULL, {error_expr}))"


def infer_type_flag(text: str, timestamps: bool = False) -> str:
    """Return the flag for the narrowest matching type. Timestamps count as text unless enabled.

    Cheap string checks run first, so a typical value needs one regex match and no cast.
    """
    colon_branch = TEXT_FLAG
    if timestamps:
        is_timestamp = f"{parse_as(text, TimestampNTZType())} IS NOT NULL"
        colon_branch = f"if({is_timestamp}, {TIMESTAMP_FLAG}, {TEXT_FLAG})"
    is_short = f"octet_length({text}) < 19"
    fits_64_bits = f"({is_short} OR try_cast({text} AS bigint) IS NOT NULL)"
    is_finite = (
        f"({is_short} AND NOT contains({text}, 'e') AND NOT contains({text}, 'E') "
        f"OR abs(try_cast({text} AS double)) < {_INFINITY})"
    )
    return f"""CASE
        WHEN {text} IS NULL THEN {MISSING_FLAG}
        WHEN contains({text}, ':') THEN {colon_branch}
        WHEN NOT contains({text}, '.') AND {_matches(text, _INTEGER_PATTERN)} AND {fits_64_bits}
            THEN {INTEGER_FLAG}
        WHEN {_matches(text, _DECIMAL_PATTERN)} AND {is_finite} THEN {DECIMAL_FLAG}
        WHEN {text} IN ({_BOOLEANS}) THEN {BOOLEAN_FLAG}
        ELSE {TEXT_FLAG}
    END"""


def resolve_type_from_flags(type_flags: str, gaps_as_double: bool = False) -> str:
    """Return the name of the common SQL type for these flags. Timestamps are never inferred.

    With ``gaps_as_double``, integer columns containing nulls and all-null columns become DOUBLE,
    matching tables loaded by tools that lack nullable integers.
    """
    double_masks = [DECIMAL_FLAG, INTEGER_FLAG | DECIMAL_FLAG]
    double_masks += [mask | MISSING_FLAG for mask in double_masks]
    if gaps_as_double:
        double_masks += [MISSING_FLAG, INTEGER_FLAG | MISSING_FLAG]
    return f"""CASE
        WHEN {type_flags} IN ({", ".join(map(str, double_masks))}) THEN 'DOUBLE'
        WHEN {has_only_type_flag(type_flags, INTEGER_FLAG)} THEN 'BIGINT'
        WHEN {has_only_type_flag(type_flags, BOOLEAN_FLAG)} THEN 'BOOLEAN'
        ELSE 'STRING'
    END"""


def has_only_type_flag(type_flags: str, flag: int) -> str:
    """Check that non-null values exist and all have the given type flag."""
    return f"{type_flags} IN ({flag}, {flag | MISSING_FLAG})"
