"""SQL expressions for parsing and formatting strings."""

from staycourse.functions.sql import literal

SHORT_INTEGER = r"-?[0-9]{1,9}"
LONG_INTEGER = r"-?[0-9]{1,18}"
DECIMAL = r"-?[0-9]{1,9}(?:\.[0-9]+)?"

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def matches(text: str, pattern: str) -> str:
    """Return a SQL predicate for a full regex match. A trailing newline is not ignored."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def clean_cell_sql(text: str) -> str:
    """Return SQL that converts a raw cell to null if it is exactly '?', and otherwise trims surrounding spaces."""
    return f"if({text} = '?', NULL, trim({text}))"


def split_csv_records(text: str) -> str:
    """Return SQL that splits CSV text into an array of non-empty records on LF or CRLF outside quoted fields.

    Quotes only count when they enclose a whole field, so an unterminated quote does not consume later lines.
    """
    terminator = r"\r?\n|\z"
    field_pattern = rf"(?>{_QUOTED_FIELD}(?=,|{terminator})|(?:[^,\r\n]++|\r(?!\n))*+)"
    quote_aware_split = f"regexp_extract_all({text}, {literal(f'({field_pattern}(?:,{field_pattern})*+)(?:{terminator})')})"
    return rf"""array_remove(if(contains({text}, '"'), {quote_aware_split}, split({text}, '\r?\n')), '')"""


def split_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV record into an array, so extra, missing and empty fields can be distinguished."""
    field_pattern = literal(f"({_QUOTED_FIELD}|[^,]*+),")
    unquoted = """replace(substring(f, 2, length(f) - 2), '""', '"')"""
    is_quoted = """startswith(f, '"') AND endswith(f, '"') AND length(f) > 1"""
    quote_aware_split = f"transform(regexp_extract_all(concat({line}, ','), {field_pattern}), f -> if({is_quoted}, {unquoted}, f))"
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def format_decimal(number: str) -> str:
    """Return SQL for the shortest round-trip string of a double below ten million, without scientific notation."""
    text = f"string({number})"
    zeros = f"repeat('0', int(substring_index({text}, 'E-', -1)) - 1)"
    digits = (
        f"trim(TRAILING '0' FROM translate(substring_index({text}, 'E', 1), '-.', ''))"
    )
    return f"if(contains({text}, 'E-'), concat(if({number} < 0, '-0.', '0.'), {zeros}, {digits}), {text})"
