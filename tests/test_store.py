"""Test that the store commits atomically and avoids unnecessary rewrites."""

import random
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from tillworks.errors import ConcurrentUpdateError, LoadError
from tillworks.sources.locations import open_source
from tillworks.sources.store import Store

PARTITION_EXPR = "id div 10"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def make_range_df(spark, start, end, note="old"):
    return spark.range(start, end, numPartitions=2).withColumn("note", F.lit(note))


def test_failed_write_keeps_existing_rows_and_leaves_no_orphan_files(spark, store):
    store.replace("t", make_range_df(spark, 0, 3))
    failing_df = make_range_df(spark, 0, 100).withColumn(
        "note", F.expr("if(id = 99, raise_error('disk full'), note)")
    )
    with pytest.raises(LoadError, match="Could not load t"):
        store.replace("t", failing_df)
    assert store.read("t").count() == 3
    assert store.superseded_folders() == []


def test_task_retry_does_not_duplicate_rows(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = make_range_df(spark, 0, 50_000)
    assert (
        store.replace("t", df.mapInArrow(fail_on_first_attempt, df.schema)).rows
        == 50_000
    )


def test_publish_exposes_drafts_and_marks_atomically_to_other_readers(spark, store):
    other_store = Store(spark, str(store.path))
    drafts = [store.draft(name, make_range_df(spark, 0, 2)) for name in ("a", "b")]
    assert other_store.table_names() == []
    store.publish(*drafts, marks={"job": 4})
    assert (
        other_store.table_names(),
        other_store.mark("job"),
        other_store.read("B").count(),
    ) == (["a", "b"], 4, 2)


def test_reader_keeps_snapshot_when_table_is_replaced(spark, store):
    snapshot_df = store.materialize("t", make_range_df(spark, 0, 2))
    store.replace("t", spark.range(5).toDF("other"))
    assert collect_sorted_rows(snapshot_df) == [(0, "old"), (1, "old")]
    assert store.read("t").columns == ["other"]
    assert [Path(folder).name for folder in store.superseded_folders()] == [
        Path(snapshot_df.inputFiles()[0]).parent.name
    ]


def test_create_table_is_idempotent(spark, store):
    df = make_range_df(spark, 0, 2)
    store.create_table("t", df.schema)
    assert (store.read("t").dtypes, store.read("t").count()) == (df.dtypes, 0)
    store.publish(store.draft_append("t", df))
    store.create_table("t", df.schema)
    assert store.read("t").count() == 2


def test_merge_defers_file_rewrites_until_compaction(spark, store):
    original_files = set(
        store.materialize("t", make_range_df(spark, 8, 21), PARTITION_EXPR).inputFiles()
    )
    upserts = make_range_df(spark, 7, 9, "new")
    store.publish(
        store.draft_merge(
            "t", upserts, ["id"], replacing=upserts.union(make_range_df(spark, 20, 21))
        )
    )
    expected = [(7, "new"), (8, "new"), *((n, "old") for n in range(9, 20))]
    assert collect_sorted_rows(store.read("t")) == expected and original_files < set(
        store.read("t").inputFiles()
    )
    assert store.superseded_folders() == []

    store.compact("t")
    assert (
        collect_sorted_rows(store.read("t")) == expected
        and len(store.read("t").inputFiles()) == 2
    )
    assert (
        set(store.read("t", ["1"]).inputFiles()) < original_files
        and len(store.superseded_folders()) == 2
    )


@pytest.mark.parametrize("partition_by", [PARTITION_EXPR, None])
def test_merge_handles_upserts_deletes_and_reinserts_in_any_order(
    spark, tmp_path, monkeypatch, partition_by
):
    monkeypatch.setattr("tillworks.sources.store.FOLDERS_PER_GENERATION", 2)
    store = Store(spark, str(tmp_path), database="merged")
    rng = random.Random(1)
    expected = dict(
        collect_sorted_rows(
            store.materialize("t", make_range_df(spark, 0, 20), partition_by)
        )
    )
    for step in range(6):
        changed_ids = rng.sample(range(24), 12)
        df = make_range_df(spark, 0, 24, str(step))
        upserts, keys = (
            df.filter(F.col("id").isin(ids)) for ids in (changed_ids[:8], changed_ids)
        )
        store.publish(store.draft_merge("t", upserts, ["id"], replacing=keys))
        expected = {
            n: note for n, note in expected.items() if n not in changed_ids
        } | dict.fromkeys(changed_ids[:8], str(step))
    assert (
        collect_sorted_rows(Store(spark, str(tmp_path)).read("t"))
        == collect_sorted_rows(spark.table("merged.t"))
        == sorted(expected.items())
    )


def test_compaction_preserves_rows_and_reduces_file_count(spark, store):
    store.materialize("t", make_range_df(spark, 0, 12), PARTITION_EXPR)
    store.publish(store.draft_append("t", make_range_df(spark, 12, 15)))
    store.compact("t")
    assert (store.read("t").count(), len(store.read("t").inputFiles())) == (15, 2)


def test_repeated_appends_trigger_auto_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("tillworks.sources.store.FOLDERS_PER_GENERATION", 2)
    store.create_table("t", make_range_df(spark, 0, 0).schema, PARTITION_EXPR)
    for row_id in range(6):
        store.publish(store.draft_append("t", make_range_df(spark, row_id, row_id + 1)))
    reopened_df = Store(spark, str(store.path)).read("t")
    assert (collect_sorted_rows(reopened_df), len(reopened_df.inputFiles())) == (
        collect_sorted_rows(make_range_df(spark, 0, 6)),
        2,
    )


def test_publishing_stale_draft_raises_concurrent_update_error(spark, store):
    store.replace("t", make_range_df(spark, 0, 1))
    stale_draft = store.draft_append("t", make_range_df(spark, 1, 2))
    Store(spark, str(store.path)).replace("t", make_range_df(spark, 5, 6))
    with pytest.raises(ConcurrentUpdateError):
        store.publish(stale_draft)
    assert collect_sorted_rows(store.read("t"), "id") == [(5,)]


def test_catalog_views_refresh_on_publish(spark, tmp_path):
    store = Store(spark, str(tmp_path), database="exposed")
    store.create_table("t", make_range_df(spark, 0, 0).schema, PARTITION_EXPR)
    assert spark.table("exposed.t").count() == 0
    store.publish(store.draft_append("t", make_range_df(spark, 9, 11)))
    store.publish(store.draft_append("t", make_range_df(spark, 11, 12)))
    catalog = open_source(spark, "catalog:exposed")
    assert catalog.table_names() == ["t"]
    assert collect_sorted_rows(catalog.read("t")) == [
        (9, "old"),
        (10, "old"),
        (11, "old"),
    ]
