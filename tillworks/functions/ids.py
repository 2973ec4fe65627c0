"""Count distinct integer ids with bitmaps.

Grouping by `id_block` instead of by id shuffles up to 64 times fewer rows for sequential ids, and counts stay exact.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_block(column: str) -> Column:
    """Return the index of the block of 64 consecutive ids that contains the id."""
    return F.shiftright(column, 6)


def count_distinct_in_block(column: str) -> Column:
    """Count the distinct ids in a group. All ids in the group must belong to the same `id_block`."""
    return F.expr(f"bit_count(bit_or(shiftleft(1L, int({column} & 63))))")
