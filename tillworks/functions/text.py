"""Normalize inconsistently formatted text from users and browsers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.functions.columns import ColumnOrName

MISSING_VALUE_LABEL = "(none)"


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase text. Empty strings become null so that they never match in joins or comparisons."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def label(text: ColumnOrName) -> Column:
    """Normalize text for use as a report label, replacing missing values with ``(none)``."""
    return F.coalesce(folded(text), F.lit(MISSING_VALUE_LABEL))


def normalize_url_path(url: ColumnOrName) -> Column:
    """Return a URL's lowercased path, without its query string."""
    return F.lower(F.substring_index(url, "?", 1))
