"""SQL expressions for cleaning and parsing raw string values. Unparseable values become null instead of raising."""

from mainstay.functions.sql import literal, literal_list

# Every character with the Unicode White_Space property.
WHITESPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

# Validate with a regex before parsing, because Spark accepts 1d and NaN as numbers and raises on 30 February.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)
_INVALID_DATE_PATTERN = rf"(?:0?[2469]|11)/31|0?2/(?:30|29/(?!{_LEAP_YEAR_PATTERN}))"
_ONE_TO_TWELVE_PATTERN = r"(?:1[0-2]|0?[1-9])"
TIMESTAMP_PATTERN = (
    rf"(?!{_INVALID_DATE_PATTERN}){_ONE_TO_TWELVE_PATTERN}/(?:[12]\d|3[01]|0?[1-9])/(?!0000)\d\d\d\d "
    rf"{_ONE_TO_TWELVE_PATTERN}:[0-5]?\d:[0-5]?\d [AaPp][Mm]"
)

YES, NO = ("Y", "YES"), ("N", "NO")


def full_match_pattern(pattern: str) -> str:
    """Build a regex literal that matches the entire string, allowing outer whitespace, with `pattern` as group 1."""
    return literal(rf"\A\p{{IsWhite_Space}}*+({pattern})\p{{IsWhite_Space}}*+\z")


def _extract_match(expression: str, pattern: str) -> str:
    return f"nullif(regexp_extract({expression}, {full_match_pattern(pattern)}, 1), '')"


def trim_to_null(expression: str) -> str:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return f"nullif(btrim({expression}, {literal(WHITESPACE)}), '')"


def code(expression: str) -> str:
    """Normalise a code by trimming and uppercasing it. Blank values become null."""
    return f"upper({trim_to_null(expression)})"


def number(expression: str) -> str:
    """Parse an ASCII decimal with an optional sign and exponent as a finite double."""
    value = f"CAST({_extract_match(expression, NUMBER_PATTERN)} AS DOUBLE)"
    return f"nullif(nullif({value}, double('Infinity')), double('-Infinity'))"


def parse_timestamp(expression: str) -> str:
    """A month-first, 12-hour date such as 3/9/2021 4:05:00 PM, as wall time that no time zone shifts."""
    return f"to_timestamp_ntz({_extract_match(expression, TIMESTAMP_PATTERN)}, 'M/d/yyyy h:m:s a')"


def parse_boolean(expression: str) -> str:
    """Parse an already trimmed string as a boolean: Y/YES is true and N/NO is false (case-insensitive)."""
    is_true, is_false = (
        f"upper({expression}) IN ({literal_list(values)})" for values in (YES, NO)
    )
    return f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END"
