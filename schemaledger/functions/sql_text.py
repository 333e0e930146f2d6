"""Regex patterns and expressions that extract object and column names from stored T-SQL.

All quantifiers are possessive or apply to single characters, so input of any length is matched in
one pass and without recursion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    contains,
    lit,
    regexp_extract_all,
    split,
    when,
)

from schemaledger.functions import ColumnOrName

WORD_CHAR_PATTERN = r"[\p{L}\p{Nd}_@#$]"
IDENTIFIER_PATTERN = rf"(?:\[[^\]]*+\]|{WORD_CHAR_PATTERN}++)"
NAME_PATTERN = rf"{IDENTIFIER_PATTERN}(?:\.{IDENTIFIER_PATTERN})*+"
_NAME_PART_PATTERN = rf"\[?((?<=\[)[^\]]*+|{WORD_CHAR_PATTERN}++)\]?"
# Unterminated string literals and comments extend to the end of the input.
STRING_LITERAL_PATTERN = r"'[^']*+'?"
COMMENT_PATTERN = r"--[^\n]*+|/\*(?s:.*?)(?:\*/|\z)"


def extract_names(definition: ColumnOrName) -> Column:
    """Extract all single- and multipart names outside string literals and comments, in order."""
    pattern = lit(f"({NAME_PATTERN})|{STRING_LITERAL_PATTERN}|{COMMENT_PATTERN}")
    return array_remove(regexp_extract_all(definition, pattern, 1), "")


def split_name(name: ColumnOrName) -> Column:
    """Split a multipart name into its identifiers, removing any brackets."""
    unquoted_parts = regexp_extract_all(name, lit(_NAME_PART_PATTERN), 1)
    return when(contains(name, lit("[")), unquoted_parts).otherwise(split(name, r"\."))
