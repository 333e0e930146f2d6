"""Text templates and formatting helpers for audit trails and scripts.

These strings must stay exactly as they are: rendered output is compared with stored files, so even
a whitespace change would mark every object in the fleet as modified.
"""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    sha2,
    trim,
    unhex,
    when,
)

from schemaledger.functions import ColumnOrName

LF = "\n"
CRLF = "\r\n"

# Audit trail templates. The labels translate to "change time", "account", "operation" and "server
# name"; the note for an object without events translates to "initial source code".
AUDIT_LINE_TEMPLATE = "变更时间:{time} 操作账号：{login_name} 变更操作：{operation} 服务器名称：{server_name}"
INITIAL_LOAD_NOTE = "初始化源代码"
XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#x0D;"}

# Script templates.
FILE_NAME_TEMPLATE = "[{object_type}]{object_name}.sql"
DROPPED_TABLE_MARKER = "TABLE IS DROPPED"
MODULE_SCRIPT_TEMPLATE = "USE {db_name}\nGO\n{body}"
TABLE_DDL_TEMPLATE = "CREATE TABLE {object_name}{body}"
TABLE_SCRIPT_TEMPLATE = "USE {db_name}\nGO\n\n" + TABLE_DDL_TEMPLATE
COLUMN_LIST_TEMPLATE = "\n(\n{columns}\n)\nGO\n\n"
COLUMN_SEPARATOR = ",\n"
COLUMN = "       [{column_name}] {type_text}{nullability}{identity}"
NULLABLE = " null"
NOT_NULLABLE = " not null "
IDENTITY = " identity"
CONSTRAINT_HEADER_TEMPLATE = (
    "ALTER TABLE {table_name} ADD CONSTRAINT {index_name} {index_kind} {clustering}"
)
INDEX_HEADER_TEMPLATE = "CREATE {clustering} INDEX {index_name} ON {table_name}"
INDEX = "{head}\n(\n    {keys}\n)\nGO\n"
KEY_SEPARATOR = "\n    ,"
DEFAULT = (
    "ALTER TABLE {table_name} ADD CONSTRAINT {constraint_name}"
    " default {definition} for {column_name}\nGO\n"
)
SECTION_TEMPLATE = "{statements}\n"

# Type ids rendered with a size (real, float, smallmoney, varbinary, varchar, binary, char, nvarchar,
# nchar), type ids rendered with a scale (decimal, numeric), and the type names for (n)varchar(max).
SIZED_TYPE_IDS = [59, 62, 122, 165, 167, 173, 175, 231, 239]
SCALED_TYPE_IDS = [106, 108]
MAX_LENGTH_TYPE_NAMES = {167: "[text]", 231: "[ntext]"}


def render_template(template: str, newline: str = LF, **values: ColumnOrName) -> Column:
    """Fill each placeholder from `values` or the column of that name; return null if any is null.

    `newline` replaces line breaks in the template only, never those inside a substituted value.
    """
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal.replace(LF, newline)))
        if field:
            parts.append(values.get(field, field))
    return concat(*parts)


def map_code_to_label(code_col: str, labels: dict[int, str]) -> Column:
    """Map the codes in a column to their labels, returning null for an unknown code."""
    value = col(code_col)
    return coalesce(*(when(value == code, label) for code, label in labels.items()))


def escape_xml(text: Column) -> Column:
    """Escape text for use inside an XML element."""
    for character, entity in XML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse each run of spaces, tabs and line breaks to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))


def digest(text: ColumnOrName) -> Column:
    """Return the binary SHA-256 hash of a string, for comparison without shuffling the full text."""
    return unhex(sha2(text, 256))
