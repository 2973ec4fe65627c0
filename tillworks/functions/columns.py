"""General-purpose helpers for column expressions and SQL quoting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote an externally supplied identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | bool) -> str:
    """Format a value as a SQL literal."""
    return (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        if isinstance(value, str)
        else str(value)
    )


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items())
    )
