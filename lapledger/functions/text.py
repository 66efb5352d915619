"""Strict parsing of numbers and missing-value markers in string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_MARKER = "\\N"

# The digit limits keep matched values within the target type's range, so casts cannot overflow.
INTEGER_PATTERN = "[0-9]{1,9}"
DECIMAL_PATTERN = r"[0-9]{1,9}(?:\.[0-9]+)?"
ID_PATTERN = "[0-9]{1,18}"


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex at both ends. Unlike ``$``, this rejects a trailing newline."""
    return rf"\A(?:{pattern})\z"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(anchor_pattern(pattern))


def to_number(text: Column, data_type: str) -> Column:
    """Parse an unsigned number as ``data_type``; return null for signs, blanks, markers and non-numeric text."""
    pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    # Common markers sort after all digits, so a string comparison rejects them before the slower regex.
    return F.when((text < ":") & matches(text, pattern), text.cast(data_type))


def has_missing_marker(text: Column) -> Column:
    """Check whether ``text`` contains the missing-value marker."""
    return text.contains(MISSING_MARKER)


def is_blank_field(text: Column) -> Column:
    """Check whether an input field is empty or contains the missing-value marker."""
    return (text == "") | has_missing_marker(text)


def nullify_missing_marker(text: Column) -> Column:
    """Return null if ``text`` contains the missing-value marker, otherwise return it unchanged."""
    return F.when(~has_missing_marker(text), text)
