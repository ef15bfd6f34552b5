"""Column expressions. All use built-in Spark functions, so they run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.expr(quoted(column)) if isinstance(column, str) else column


def text_literal(text: str) -> str:
    """Format a string as a SQL literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def double_literal(value: float) -> str:
    """Format a finite number as a SQL double literal that round-trips exactly."""
    return f"({float(value)!r}D)"
