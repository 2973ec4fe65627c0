"""Partitioning schemes for stored tables, as SQL expressions that map each row to a partition number.

An incremental job reads only the partitions affected by its batch. Every scheme has a bounded
number of partitions, regardless of row count.
"""

from collections.abc import Collection
from datetime import date

ID_PARTITIONS = 4096
IDS_IN_FIRST_RANGE = 4096


def partition_by_year(column: str) -> str:
    """Partition by the year of a date or timestamp. Suits aggregate tables, where monthly partitions would be tiny."""
    return f"coalesce(year({column}), 0)"


def partition_by_month(column: str) -> str:
    """Partition by the month of a date or timestamp, formatted as yyyyMM (e.g. 202603)."""
    return f"coalesce(year({column}) * 100 + month({column}), 0)"


def partition_to_month_start(partition_expr: str) -> str:
    """Return SQL that converts a `partition_by_month` partition number to the first day of the month, or null."""
    return f"if({partition_expr} > 0, make_date(int({partition_expr} div 100), {partition_expr} % 100, 1), NULL)"


def month_partition_predicate(column: str, partitions: Collection[str]) -> str:
    """Return a SQL predicate that matches timestamps in the given `partition_by_month` partitions.

    Consecutive months are merged into simple range filters, so predicate pushdown can skip files outside them.
    """
    month_indexes = {
        int(partition) // 100 * 12 + int(partition) % 100 - 1
        for partition in partitions
    }
    boundaries = sorted(month_indexes ^ {month + 1 for month in month_indexes})
    timestamps = [
        f"make_timestamp_ntz({boundary // 12}, {boundary % 12 + 1}, 1, 0, 0, 0)"
        for boundary in boundaries
    ]
    range_filters = (
        f"{column} >= {start} AND {column} < {end}"
        for start, end in zip(timestamps[::2], timestamps[1::2], strict=True)
    )
    return f"({' OR '.join(range_filters) or 'false'})"


def list_month_partitions(start_date: date, end_date: date) -> list[str]:
    """List the `partition_by_month` partitions that cover an inclusive date range."""
    month_indexes = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [str(month // 12 * 100 + month % 12 + 1) for month in month_indexes]


def partition_by_id_range(column: str) -> str:
    """Partition by ranges of consecutive ids, so that a batch of recent ids affects few partitions.

    Range width grows with the square root of the id, which suits any table size without tuning: a million ids give
    16 ranges and a billion about 500. Partition numbers wrap at `ID_PARTITIONS`, so the count stays bounded even
    with outlier ids.
    """
    return f"coalesce(floor(sqrt(abs({column} / {IDS_IN_FIRST_RANGE}))) % {ID_PARTITIONS}, 0)"
