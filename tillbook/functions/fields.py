"""Spark SQL expressions for strict CSV field parsing.

Spark's CSV reader tolerates stray quotes, padded numbers and blank lines, and supports only one null token. The feeds
must reject such input and account for every line, so fields are split and validated with string functions instead.

Arguments and return values are SQL strings: a wide feed needs hundreds of these expressions, and a string can be sent
to the JVM in a single call.
"""

from __future__ import annotations

from tillbook.schemas import AMOUNT_TYPE

# Field values treated as null in any column.
NULL_TOKENS = (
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

# Accepted input format for each data type.
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?"
)
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]++(?:\.0)?",
    AMOUNT_TYPE: r"-?[0-9]{1,12}(?:\.[0-9]{1,2})?",
    "timestamp_ntz": _TIMESTAMP_PATTERN,
    "date": _TIMESTAMP_PATTERN,
}
_ISO_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?)?"
_ISO_TYPE_PATTERNS = {
    **_TYPE_PATTERNS,
    "timestamp_ntz": _ISO_TIMESTAMP_PATTERN,
    "date": _ISO_TIMESTAMP_PATTERN,
}

FIELD_TYPES = ("string", *_TYPE_PATTERNS)

# A field is either unquoted or quoted, with embedded quotes escaped by doubling. Possessive quantifiers keep matching
# linear and avoid stack overflows on long fields.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_UNQUOTED_CONTENT = r'[^",]*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_CONTENT})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_CONTENT_AFTER_COMMA = f',"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_CONTENT})'


def split_fields(line: str) -> str:
    """Split a line into fields and strip their enclosing quotes. Evaluates to null if the quoting is malformed."""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE r'{_LINE}' THEN regexp_extract_all(',' || {line}, r'{_CONTENT_AFTER_COMMA}')
    END"""


def ends_inside_quotes(line: str, starts_inside: bool) -> str:
    """Check whether a line ends inside an open quoted field and has otherwise valid quoting."""
    normalized_line = f"""'"' || {line}""" if starts_inside else line
    return rf"""if(contains({line}, '"'), {normalized_line} RLIKE r'\A(?:{_FIELD},)*+"{_QUOTED_CONTENT}\z', {starts_inside})"""


def is_not_null_token(field: str) -> str:
    """Check that the field is not one of `NULL_TOKENS`."""
    tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return f"(octet_length({field}) > {max(map(len, NULL_TOKENS))} OR {field} NOT IN ({tokens}))"


def cast_field(field: str, data_type: str, iso_times: bool = False) -> str:
    """Cast a field from `split_fields` to `data_type`. Null tokens and malformed values become null.

    With `iso_times`, timestamps may also use a `T` separator, omit seconds or include fractional seconds.
    """
    if data_type == "string":
        return f"""if({is_not_null_token(field)}, replace({field}, '""', '"'), NULL)"""
    if data_type == "bigint":
        cast_expr = f"try_cast(substring_index({field}, '.', 1) AS bigint)"
    elif data_type == "date":
        # A direct cast to date would ignore the time component, which must be valid even though it is dropped.
        cast_expr = f"cast(try_cast({field} AS timestamp_ntz) AS date)"
    else:
        cast_expr = f"try_cast({field} AS {data_type})"
    return rf"if({field} RLIKE r'\A{(_ISO_TYPE_PATTERNS if iso_times else _TYPE_PATTERNS)[data_type]}\z', {cast_expr}, NULL)"
