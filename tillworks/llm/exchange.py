"""Shuffle billions of small entries by key as compressed payloads instead of one Spark row per entry.

A table of entries is a 2-D array of 64-bit integers with one row per field. The first field is a uniformly
distributed key. Each task buckets its table by key prefix, and Spark groups the payloads by bucket. When there are
too many buckets to keep payloads large, the shuffle runs in multiple steps, as in a radix sort.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import run_offsets
from tillworks.llm.tasks import Batches, Columns, map_batches

PAYLOAD_SCHEMA = "bucket long, parcel binary"
ENTRIES_PER_BUCKET = 1_000_000
MIN_BUCKET_BITS = 8
MAX_STEP_BITS = 10
ENTRIES_PER_TASK = 2_000_000
# Past this limit, each task processes more buckets sequentially.
MAX_TASKS = 200_000


@dataclass(frozen=True)
class Exchange:
    """Shuffle entries with ``fields`` fields by key. ``steps`` holds the bucket prefix bits after each shuffle.

    Keys are truncated to the bucket prefix plus 32 bits, so about one key in 4,000 collides with a different key.
    """

    fields: int
    steps: tuple[int, ...]
    tasks: int

    @classmethod
    def sized_for(cls, num_entries: int, fields: int) -> "Exchange":
        bucket_bits = max(
            MIN_BUCKET_BITS, (num_entries // ENTRIES_PER_BUCKET).bit_length()
        )
        num_steps = math.ceil(bucket_bits / MAX_STEP_BITS)
        steps = tuple(
            math.ceil(bucket_bits * step / num_steps)
            for step in range(1, num_steps + 1)
        )
        return cls(
            fields, steps, tasks=min(num_entries // ENTRIES_PER_TASK + 1, MAX_TASKS)
        )

    def send(self, keys: np.ndarray, *fields: np.ndarray) -> Columns:
        """Serialize entries into `PAYLOAD_SCHEMA` columns. The entries must already be sorted by key."""
        truncated_keys = keys >> np.uint64(32 - self.steps[-1])
        return self._parcels(
            0, np.stack([truncated_keys, *fields], dtype=np.uint64, casting="unsafe")
        )

    def deliver(
        self,
        payloads: DataFrame,
        process_bucket: Callable[[np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Shuffle payloads and call ``process_bucket`` on each bucket's sorted table of all entries for its keys."""
        rebucket_stages = [
            (partial(self._parcels, step), PAYLOAD_SCHEMA)
            for step in range(1, len(self.steps))
        ]
        for handler, stage_schema in [*rebucket_stages, (process_bucket, schema)]:
            # Buckets are evenly sized, so round-robin assignment balances tasks better than hash partitioning.
            partitioned = payloads.select("bucket", "parcel").repartitionById(
                self.tasks, F.col("bucket").cast("int")
            )
            payloads = map_batches(
                partitioned.sortWithinPartitions("bucket"),
                partial(self._open_buckets, handler),
                stage_schema,
            )
        return payloads

    def _parcels(self, step: int, table: np.ndarray) -> Columns:
        remaining_bits = self.steps[-1] - self.steps[step]
        prefixes = table[0] >> np.uint64(32 + remaining_bits)
        starts = run_offsets(prefixes)[:-1]
        # Before the final step, the remaining bits of the bucket id are a salt taken from the low bits of a key.
        buckets = prefixes[starts] << np.uint64(remaining_bits) | table[
            0, starts
        ] & np.uint64((1 << remaining_bits) - 1)
        table = table.copy()
        first_keys = table[0, starts]
        table[0, 1:] = np.diff(table[0])
        table[0, starts] = first_keys
        # Split into byte planes, because bytes of the same significance compress better together.
        byte_planes = (
            table.view(np.uint8)
            .reshape(self.fields, table.shape[1], 8)
            .transpose(0, 2, 1)
        )
        compressor = zstandard.ZstdCompressor(level=1)
        chunks = np.split(byte_planes, starts, axis=2)[1:]
        return {
            "bucket": buckets,
            "parcel": [
                compressor.compress(np.ascontiguousarray(chunk)) for chunk in chunks
            ],
        }

    def _unpacked(self, payload: bytes) -> np.ndarray:
        byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            self.fields, 8, -1
        )
        table = np.empty((self.fields, byte_planes.shape[2]), np.uint64)
        for byte_index in range(8):
            table.view(np.uint8)[:, byte_index::8] = byte_planes[:, byte_index]
        np.cumsum(table[0], out=table[0])
        return table

    def _open_buckets(
        self, process_bucket: Callable[[np.ndarray], Columns], batches: Batches
    ) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["parcel"], strict=True)
        )
        for _, group in groupby(rows, itemgetter(0)):
            table = np.concatenate(
                [self._unpacked(payload.as_py()) for _, payload in group], axis=1
            )
            yield process_bucket(table.take(np.argsort(table[0]), axis=1))
