"""Streaming recovery tests. Each stream receives its input in chunks, fails after writing a batch but before Spark
commits it, and has its output compacted. The final result must match a single batch run over the full input.
"""

import pytest
from pyspark.errors import StreamingQueryException

from searchlake.plans.load import load_csv
from searchlake.sources.catalog import input_files
from searchlake.sources.storage import list_files
from searchlake.sources.tables import RECORD_SCHEMA, read_tables
from searchlake.statements import build_statement
from searchlake.streaming.intake import FeedMonitor, FileLoader, StreamDeduplicator
from searchlake.streaming.job import stream_table
from searchlake.streaming.reports import ReportUpdater, TopQueries
from searchlake.streaming.translating import (
    NewQueryTranslator,
    TranslationLatencyMonitor,
)
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    fail_once,
    make_spy_model,
    collect_rows,
    settings,
    read_table_rows,
    write_files,
    write_rows,
)

NUM_CHUNKS = 3


@pytest.fixture
def follow(spark, tmp_path, hostile_folder, monkeypatch):
    """Return a runner that takes `job_factory(records, translations, folder)` through two deliveries and a failure."""
    table_names = ("search_records", "translations")

    def write_chunk(chunk_index: int) -> None:
        for name in table_names:
            rows = read_table_rows(hostile_folder, name)[chunk_index::NUM_CHUNKS]
            write_rows(
                tmp_path / "in" / f"{name}.parquet" / f"{chunk_index}.parquet",
                name,
                rows,
            )

    def run(job_factory):
        def create_job():
            streams = [
                stream_table(spark, str(tmp_path / "in"), name, files_per_batch=1)
                for name in table_names
            ]
            return job_factory(*streams, str(tmp_path / "out"))

        write_chunk(0)
        write_chunk(1)
        fail_once(monkeypatch, type(create_job()), "store", on_call=2, after=True)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            create_job().catch_up()
        create_job().compact()
        write_chunk(2)
        create_job().catch_up()
        return create_job().catch_up()

    return run


@pytest.fixture
def lookups(spark, hostile_folder):
    return read_tables(spark, hostile_folder, "countries", "translations")


def test_report_updater(follow, lookups, hostile_folder):
    result = follow(lambda records, _, folder: ReportUpdater(records, *lookups, folder))
    assert_matches_sql(result, build_statement("search_report"), hostile_folder)


def test_translation_lookup_is_reused_across_batches_and_deleted_after_run(
    spark, follow, lookups, hostile_folder
):
    lookup_files = []

    class SpyReportUpdater(ReportUpdater):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            lookup_files.append(input_files(self.answers.read()))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = follow(
            lambda records, _, folder: SpyReportUpdater(records, *lookups, folder)
        )
        assert_matches_sql(result, build_statement("search_report"), hostile_folder)
    assert lookup_files[0] == lookup_files[1] != lookup_files[2] == lookup_files[3]
    assert not any(list_files(file) for files in lookup_files for file in files)


def test_stream_deduplicator(follow, hostile_folder):
    result = follow(lambda records, _, folder: StreamDeduplicator(records, folder))
    assert_same_rows(result, set(read_table_rows(hostile_folder, "search_records")))


def test_feed_monitor(follow, lookups, hostile_folder):
    result = follow(lambda records, _, folder: FeedMonitor(records, lookups[0], folder))
    assert_matches_sql(result, build_statement("stream_feed_monitor"), hostile_folder)


def test_top_queries(follow, hostile_folder):
    result = follow(lambda records, _, folder: TopQueries(records, folder))
    assert_matches_sql(result, build_statement("stream_top_queries"), hostile_folder)


def test_translation_latency_monitor(follow, hostile_folder):
    assert_matches_sql(
        follow(TranslationLatencyMonitor),
        build_statement("stream_translation_wait"),
        hostile_folder,
    )


def test_new_query_translator_calls_model_once_per_text(
    follow, lookups, hostile_folder, tmp_path
):
    model, get_calls = make_spy_model(tmp_path / "calls")
    result = follow(
        lambda records, _, folder: NewQueryTranslator(records, *lookups, model, folder)
    )
    assert_matches_sql(
        result, build_statement("stream_translate_new_queries"), hostile_folder
    )
    assert get_calls() == sorted(row[:2] for row in collect_rows(result))


def test_file_loader_matches_batch_load(
    spark, tmp_path, hostile_folder, database, monkeypatch
):
    uploads = [
        row
        for row in read_table_rows(hostile_folder, "upload_lines")
        if row[0].split("/")[0] == "records"
    ]
    files = list(
        brute_force.assemble_export_files(
            [(f"{row[0]}/{row[1]}", row[2], row[3].encode()) for row in uploads]
        ).items()
    )

    def create_loader() -> FileLoader:
        return FileLoader(
            spark, str(tmp_path / "records"), str(tmp_path / "out"), files_per_batch=2
        )

    write_files(tmp_path, dict(files[2:]))
    fail_once(monkeypatch, FileLoader, "store", on_call=2, after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        create_loader().catch_up()
    create_loader().compact()
    write_files(tmp_path, dict(files[:2]))
    create_loader().catch_up()
    streamed_df = create_loader().catch_up()

    batch_result = load_csv(spark, str(tmp_path / "records"), database, RECORD_SCHEMA)
    assert_same_rows(streamed_df.drop("file_name"), batch_result.rows)
    assert_same_rows(create_loader().rejects(), batch_result.rejects)
    assert {"_b.CSV", "a.csv", "c (1).csv"} <= {
        name for name, *_ in collect_rows(streamed_df)
    }


def test_running_loader_ingests_new_files(spark, tmp_path):
    loader = FileLoader(
        spark, write_files(tmp_path / "watched", {}), str(tmp_path / "out")
    )
    query = loader.start("100 milliseconds")
    try:
        for file_number in range(1, 3):
            write_files(
                tmp_path,
                {
                    "upload.tmp": f"header\nday,country,device,section,locale,query,{file_number},1\n"
                },
            )
            (tmp_path / "upload.tmp").rename(
                tmp_path / "watched" / f"{file_number}.csv"
            )
            # Wait twice: the first call may return based on a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert loader.read().count() == file_number
    finally:
        query.stop()
