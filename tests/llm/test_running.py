"""Test that file-writing jobs tolerate task retries, and that queries run from the command line."""

from pyspark import TaskContext

from tests.llm.support import documents, pages, prose
from tests.support import collect_sorted_rows
from tillworks.llm import tasks, token_shards, warc_writer
from tillworks.llm.__main__ import main
from tillworks.llm.queries import VOCABULARY_FILE
from tillworks.llm.tokens import Encoding
from tillworks.llm.warc_reader import read_warc


def dying_once(rows, work, schema):
    """Wrap `map_batches` so that each task's first attempt fails after writing its files."""

    def fail_first_attempt(batches):
        yield from work(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return tasks.map_batches(rows, fail_first_attempt, schema)


def test_task_retry_does_not_duplicate_warc_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc_writer, "map_batches", dying_once)
    warc_writer.write_warc(
        pages(spark, [(i, f"u{i}", prose(i, 5)) for i in range(9)]), str(tmp_path)
    )
    assert collect_sorted_rows(read_warc(spark, str(tmp_path)), "url") == [
        (f"u{i}",) for i in range(9)
    ]


def test_reader_ignores_shards_from_failed_task_attempts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_shards, "map_batches", dying_once)
    docs = documents(spark, [(i, "one") for i in range(9)])
    encoding = Encoding.from_file(VOCABULARY_FILE, end_id=1)
    manifest = token_shards.write_token_shards(docs, encoding, str(tmp_path))
    assert len(list(tmp_path.glob("*.repair"))) == 2 * manifest.count()
    result_df = token_shards.read_token_shards(spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "doc_id", "start") == [
        (i, 2 * i) for i in range(9)
    ]


def test_cli_writes_query_result_to_parquet(spark, sample_shop, tmp_path):
    main(["page_texts", sample_shop, str(tmp_path / "texts")])
    output_df, source_df = (
        spark.read.parquet(path)
        for path in (f"{tmp_path}/texts", f"{sample_shop}/pages.parquet")
    )
    assert collect_sorted_rows(output_df, "page_id") == collect_sorted_rows(
        source_df, "page_id"
    )
