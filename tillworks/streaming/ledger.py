"""Deduplicate a stream against its entire history.

Spark's streaming deduplication shuffles all duplicates of a row to one task before dropping any, and without a
watermark it keeps every key in state. `SeenKeyIndex` instead stores the seen keys in a table partitioned by ID range.
Duplicates are reduced before the shuffle, each micro-batch reads only the ranges that contain its IDs, and the index
is committed atomically with the results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillworks.scratch import checkpointed
from tillworks.sources.partitioning import partition_by_id_range
from tillworks.sources.store import StagedVersion, Store


class SeenKeyIndex:
    """Stores the ``key`` and ``extra_columns`` of each row in a stream. The first key column must be an ID."""

    def __init__(
        self,
        store: Store,
        name: str,
        stream_df: DataFrame,
        key: Sequence[str],
        extra_columns: Sequence[str] = (),
    ):
        self._store = store
        self._name = name
        self._key = list(key)
        store.create_table(
            name,
            stream_df.select(*key, *extra_columns).schema,
            partition_by_id_range(key[0]),
        )

    def entries_near(self, df: DataFrame) -> DataFrame:
        """Read the index entries from the ID-range partitions that ``df`` maps to."""
        return self._store.read(self._name, self._store.partitions_of(self._name, df))

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the distinct rows whose key is not yet in the index."""
        return checkpointed(
            df.distinct().join(self.entries_near(df), self._key, "left_anti")
        )

    def draft_record(self, unseen_df: DataFrame) -> StagedVersion:
        """Stage an append of ``unseen_df`` to the index."""
        return self._store.draft_append(self._name, unseen_df)
