"""Expressions that normalize, qualify and quote identifiers and build file names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, lower, replace, rtrim, when

from schemaledger.functions import ColumnOrName, as_column
from schemaledger.functions.formats import FILE_NAME_TEMPLATE, render_template
from schemaledger.model import DEFAULT_SCHEMA


def fold(name: ColumnOrName) -> Column:
    """Lowercase a name and strip trailing spaces, to match how the database compares names."""
    return lower(rtrim(name))


def login_key() -> Column:
    """Return the normalized `login_name`, or '' if it is null."""
    return coalesce(fold("login_name"), lit("")).alias("login_key")


def qualify_name(schema: ColumnOrName, name: ColumnOrName) -> Column:
    """Return `schema.name`, or the unqualified name if the schema is the default or null."""
    qualified_name = concat(schema, lit("."), name)
    return when(fold(schema) != DEFAULT_SCHEMA, qualified_name).otherwise(
        as_column(name)
    )


def remove_spaces(name: ColumnOrName) -> Column:
    """Remove all spaces from a name, to match how it appears in version control."""
    return replace(name, lit(" "))


def bracketed(name: ColumnOrName) -> Column:
    """Quote a name with square brackets for use in a T-SQL statement."""
    return render_template("[{name}]", name=replace(name, lit("]"), lit("]]")))


def file_name() -> Column:
    """Build the version control file name from a row's `object_type` and `object_name`."""
    return render_template(
        FILE_NAME_TEMPLATE, object_name=remove_spaces("object_name")
    ).alias("file_name")
