"""Helpers for building safely escaped SQL fragments.

Every ``Column`` call is a round trip to the JVM, so expressions over hundreds of names are much faster to build as
a SQL string that is parsed once.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote a string as a SQL literal. Also escapes braces to prevent Spark's ``${name}`` variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{") + "'"
    )


def build_struct_sql(fields: Mapping[str, str]) -> str:
    """Build a SQL struct expression from a mapping of field names to expressions."""
    return (
        "struct("
        + ", ".join(
            f"{expr} AS {quote_identifier(name)}" for name, expr in fields.items()
        )
        + ")"
    )


def isin_strings(column_name: str, values: Iterable[str]) -> Column:
    """Build the equivalent of ``isin`` for a long list of strings as a single SQL expression."""
    in_list = ", ".join(map(quote_text, values))
    return (
        F.expr(f"{quote_identifier(column_name)} IN ({in_list})")
        if in_list
        else lit(False)
    )
