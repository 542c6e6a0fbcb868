"""Tests for the full refresh and the CLI. The corrupt export is synthetic test data."""

import shutil

import pytest

from searchlake import cli
from searchlake.plans import refresh
from searchlake.plans.load import load_csv, read_loaded_table
from searchlake.plans.refresh import refresh_database
from searchlake.sources import catalog
from tests.support import (
    assert_same_rows,
    get_data_dir,
    fail_once,
    make_spy_model,
    collect_rows,
    snapshot_files,
    write_files,
)

EXPORTS = {
    "a.csv": b'a;b;c;d;e;f;g;h\r\n2024-01-01; Spain ;app-ios;MAN;en_GB;\0"red\ndress";2.5;1\r\nshort;row\r\n',
    "b.tsv": b'a\tb\tc\td\te\tf\tg\t"h\ni"\n2024-01-01\tSpain\tapp-ios\t\ten\t" 27"" tv "\t1\t1\n',
}
EXPECTED_REPORT = [
    (
        "2024-01-01",
        "ES",
        "Spain",
        "app",
        "ios",
        "MAN",
        "en",
        "TEXT",
        "red dress",
        "red dress",
        3,
        1,
    ),
    (
        "2024-01-01",
        "ES",
        "Spain",
        "app",
        "ios",
        None,
        "en",
        "TEXT",
        ' 27" tv ',
        ' 27" tv ',
        1,
        1,
    ),
]
STEPS = ["prepare_exports", "load_lines", "load_csv", "publish_report"]
EXPECTED_TABLES = [
    "countries",
    "countries_rejects",
    "final_table",
    "records",
    "records_rejects",
]


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str]:
    return (
        write_files(tmp_path / "exports", EXPORTS),
        write_files(tmp_path, {"lookup.csv": "C,I\nSpain,ES\n"}) + "/lookup.csv",
    )


def list_table_names(spark, database: str) -> list[str]:
    return sorted(table.name for table in spark.catalog.listTables(database))


def test_refresh_is_independent_of_part_size_and_existing_tables(
    spark, inputs, database
):
    catalog.ensure_database(spark, database)
    for part_bytes in (20, 1 << 20, 1 << 20):
        spark.range(3).write.saveAsTable(f"{database}.leftover")
        assert_same_rows(
            refresh_database(spark, *inputs, database, part_bytes=part_bytes),
            EXPECTED_REPORT,
        )
        assert list_table_names(spark, database) == EXPECTED_TABLES
    rejects_df = spark.table(f"{database}.records_rejects").select(
        "file_name", "reason", "line_text"
    )
    assert collect_rows(rejects_df) == [("a.csv", "field_count", "short;row")]


@pytest.mark.parametrize("step", STEPS[1:])
def test_interrupted_refresh_resumes_from_failed_step(
    spark, inputs, database, monkeypatch, step
):
    fail_once(monkeypatch, refresh, step)
    with pytest.raises(InterruptedError):
        refresh_database(spark, *inputs, database)
    for table_name in list_table_names(spark, database):
        catalog.drop_table(spark, f"{database}.{table_name}")
    for completed_step in STEPS[: STEPS.index(step)]:
        fail_once(monkeypatch, refresh, completed_step)
    assert_same_rows(refresh_database(spark, *inputs, database), EXPECTED_REPORT)
    assert list_table_names(spark, database) == EXPECTED_TABLES


def test_interrupted_refresh_restarts_when_input_changes(
    spark, tmp_path, inputs, database, monkeypatch
):
    fail_once(monkeypatch, refresh, "publish_report")
    with pytest.raises(InterruptedError):
        refresh_database(spark, *inputs, database)
    write_files(tmp_path / "exports", {"b.tsv": "only a header\n"})
    assert_same_rows(refresh_database(spark, *inputs, database), EXPECTED_REPORT[:1])


def test_refresh_removes_orphaned_table_files(spark, tmp_path, inputs, database):
    catalog.ensure_database(spark, f"{database}_earlier", str(tmp_path))
    load_csv(spark, inputs[1], f"{database}_earlier", table="old")
    # Simulate a new process: the database files exist but are not registered in its catalog.
    database_dir = shutil.copytree(
        tmp_path / f"{database}_earlier.db", tmp_path / "warehouse" / f"{database}.db"
    )
    assert snapshot_files(database_dir / "old") and not spark.catalog.databaseExists(
        database
    )
    assert_same_rows(
        refresh_database(
            spark, *inputs, database, warehouse=str(tmp_path / "warehouse")
        ),
        EXPECTED_REPORT,
    )
    assert not list(database_dir.glob("old*"))
    with pytest.raises(FileNotFoundError):
        read_loaded_table(spark, f"{database}.old")


def test_resumed_refresh_does_not_repeat_model_calls(
    spark, tmp_path, inputs, database, monkeypatch
):
    model, get_calls = make_spy_model(tmp_path / "calls")
    fail_once(monkeypatch, refresh, "publish_report", after=True)
    with pytest.raises(InterruptedError):
        refresh_database(spark, *inputs, database, model=model)
    report_df = refresh_database(spark, *inputs, database, model=model)
    assert get_calls() == sorted((row[6], row[8]) for row in EXPECTED_REPORT)
    assert all(
        row.search_query_translated.startswith("[en>es]") for row in report_df.collect()
    )


def test_refresh_by_name_handles_mixed_encodings_delimiters_and_column_orders(
    spark, tmp_path, database
):
    export = "sessions;note;searchs;search_query;language;section;device;country;local_date\n"
    export += '1;x;3;"red\ndress";en_GB;MAN;app-ios;España;2024-01-01\n1;x;many;a;en;MAN;app;España;2024-01-01\n'
    upload = "COUNTRY|LOCAL_DATE|DEVICE|LANGUAGE|SEARCH_QUERY|SEARCHS|SESSIONS\n"
    upload += 'España|2024-01-01|app-ios|en|" 27"" tv "|1|1\nshort\n'
    exports_path = write_files(
        tmp_path / "exports",
        {"a.csv": export.encode("utf-16"), "b.csv": export.encode("latin-1")},
    )
    uploads_path = write_files(tmp_path / "uploads", {"a.csv": upload})
    countries_path = (
        write_files(tmp_path, {"lookup.csv": "country_iso,country\nES,España\n"})
        + "/lookup.csv"
    )
    report_df = refresh_database(
        spark,
        exports_path,
        countries_path,
        database,
        encoding=None,
        by_name=True,
        uploads_path=uploads_path,
    )
    assert_same_rows(
        report_df, [(*row[:2], "España", *row[3:]) for row in EXPECTED_REPORT]
    )
    assert_same_rows(
        spark.table(f"{database}.records_rejects").select(
            "source", "file_name", "reason"
        ),
        [
            ("export", "a.csv", "cast"),
            ("export", "b.csv", "cast"),
            ("upload", "a.csv", "field_count"),
        ],
    )
    assert list_table_names(spark, database) == EXPECTED_TABLES


def test_invalid_arguments_leave_database_unchanged(spark, tmp_path, inputs, database):
    exports_path, countries_path = inputs
    catalog.ensure_database(spark, database, str(tmp_path / "warehouse"))
    existing_df = catalog.replace_table(spark.range(3), f"{database}.precious")
    path_in_database = write_files(
        tmp_path / "warehouse" / f"{database}.db" / "raw", EXPORTS
    )
    for args, kwargs in [
        (("", countries_path, database), {}),
        ((exports_path, f"{countries_path}.missing", database), {}),
        ((exports_path, countries_path, "a b"), {}),
        ((path_in_database, countries_path, database), {}),
        ((*inputs, database), {"part_bytes": 0}),
        ((*inputs, database), {"encoding": "utf-16"}),
        ((*inputs, database), {"encoding": "no such encoding"}),
        ((*inputs, database), {"translations": existing_df}),
    ]:
        with pytest.raises((ValueError, FileNotFoundError)):
            refresh_database(spark, *args, **kwargs)
    assert existing_df.count() == 3


def test_cli_runs_pipeline_steps(spark, tmp_path, database, capsys):
    header = (
        "LOCAL_DATE,COUNTRY,DEVICE,SECTION,LANGUAGE,SEARCH_QUERY,SEARCHS,SESSIONS\n"
    )
    files = {
        "records.csv": header + "2024-01-01,Spain,app-ios,MAN,fr,robe,2,1\n",
        "countries.csv": "COUNTRY,COUNTRY_ISO\nSpain,ES\n",
    }
    input_dir = write_files(tmp_path / "in", files)
    cli.main(
        ["prepare", f"{input_dir}/records.csv", f"{tmp_path}/out", "--part-mib", "1"]
    )
    cli.main(["load", f"{input_dir}/countries.csv", database])
    cli.main(["load", f"{tmp_path}/out/parts/records.csv", database])
    cli.main(
        ["report", database, "--model", "searchlake.translation.model:tagging_model"]
    )
    cli.main(["report", database, "--row-limit", "1"])
    assert spark.table(f"{database}.final_table_preview").columns[-1] == "base_rows"
    assert collect_rows(
        spark.table(f"{database}.final_table").select("search_query_translated")
    ) == [("[fr>es] robe",)]
    cli.main(
        ["refresh", f"{input_dir}/records.csv", f"{input_dir}/countries.csv", database]
    )
    assert capsys.readouterr().out.endswith(f"{database}.final_table: 1 rows\n")


def test_cli_runs_job_and_reports_validation_errors(spark, tmp_path, capsys):
    cli.main(
        [
            "run",
            "records_column_profile",
            get_data_dir("sf0.001"),
            "--output",
            f"{tmp_path}/profile",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 8
    with pytest.raises(SystemExit):
        cli.main(
            ["prepare", str(tmp_path / "profile"), f"{tmp_path}/out", "--part-mib", "0"]
        )
    assert "must be a positive number" in capsys.readouterr().err
