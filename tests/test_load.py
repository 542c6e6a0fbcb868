"""Tests for CSV loading. All malformed lines are synthetic test data."""

import pytest

from searchlake.plans.load import infer_schema, load_csv, load_datasets
from searchlake.plans.load_by_name import get_line_outcomes, load_datasets_by_name
from searchlake.quality.profiles import profile_tables
from searchlake.sources import catalog
from searchlake.sources.landing import read_numbered_data_lines
from tests.support import assert_same_rows, fail_once, collect_rows, write_files

SCHEMA = "id bigint, reason string, n bigint"
VALID_LINES = {
    b"1,NULL,5": (1, None, 5),
    b"2,,NULL": (2, None, None),
    b'3,"",6\r': (3, None, 6),
    b"4,  pad  , 7": (4, "pad", 7),
    b'5," in "," 8 "': (5, " in ", 8),
    b"6,NA,1e2": (6, "NA", 100),
    b"7,null,2.5": (7, "null", 3),
    b'8, "a,""b""" ,3': (8, 'a,"b"', 3),
    b'9,27" tv,1': (9, '27" tv', 1),
}
REJECTED_LINES = {
    b"10,x,oops": ("cast", "n"),
    b"x,x,oops": ("cast", "id"),
    b"11,x": ("field_count", None),
    b"": ("field_count", None),
    b'12,"x"y,1': ("quote", None),
    b'13,"x,1': ("quote", None),
    b"14,\xff,1": ("encoding", None),
}
CSV_CONTENT = b"\n".join([b"any,header", *VALID_LINES, *REJECTED_LINES])


@pytest.mark.parametrize("landed", [False, True])
def test_every_line_is_loaded_or_rejected(spark, tmp_path, database, landed):
    input_dir = write_files(
        tmp_path / "orders",
        {"_a.CSV": CSV_CONTENT, "b.txt": CSV_CONTENT, "old/c.csv": CSV_CONTENT},
    )
    result = load_csv(
        spark,
        input_dir,
        database,
        SCHEMA,
        landing_root=str(tmp_path / "landing") if landed else None,
    )
    assert_same_rows(spark.table(f"{database}.orders"), VALID_LINES.values())
    assert_same_rows(
        spark.table(f"{database}.orders_rejects").select("reason", "column_name"),
        REJECTED_LINES.values(),
    )
    assert result.rows.count() == len(VALID_LINES)


@pytest.mark.parametrize("landed", [False, True])
def test_rejects_record_source_file_and_byte_offset(spark, tmp_path, database, landed):
    csv_path = write_files(tmp_path, {"orders.csv": CSV_CONTENT}) + "/orders.csv"
    result = load_csv(
        spark,
        csv_path,
        database,
        SCHEMA,
        landing_root=str(tmp_path / "landing") if landed else None,
    )
    for file_name, offset, line in collect_rows(
        result.rejects.selectExpr("file_name", "byte_offset", "binary(line_text)")
    ):
        assert (file_name, CSV_CONTENT[offset:].split(b"\n")[0]) == ("orders.csv", line)


def test_rerun_after_interruption_replaces_table_with_different_schema(
    spark, tmp_path, database, monkeypatch
):
    input_dir = write_files(tmp_path / "orders", {"a.csv": "h\n1,a,2\n"})
    catalog.ensure_database(spark, database)
    spark.range(5).write.saveAsTable(f"{database}.orders")
    fail_once(monkeypatch, catalog, "register_table")
    with pytest.raises(InterruptedError):
        load_csv(spark, input_dir, database, SCHEMA)
    for _ in range(2):
        result = load_csv(spark, input_dir, database, SCHEMA)
        assert (collect_rows(spark.table(result.table)), result.rejects.count()) == (
            [(1, "a", 2)],
            0,
        )


def test_infers_column_types(spark, tmp_path):
    expected_types = {
        ("1", "007"): "bigint",
        ("1", ""): "double",
        ("1.5", str(2**63)): "double",
        ("1", str(2**63)): "string",
        ("", "NULL"): "string",
        ("True", "false"): "boolean",
        ("True", ""): "string",
        ("2024-01-01", "2024-01-02"): "string",
        ("NA", "1"): "string",
    }
    rows = [
        [f"c{index}" for index in range(len(expected_types))],
        *zip(*expected_types),
        ["too", "few"],
        ['"broken'],
    ]
    schema = infer_schema(
        spark, write_files(tmp_path, {"a.csv": "\n".join(map(",".join, rows))})
    )
    assert [field.dataType.simpleString() for field in schema] == list(
        expected_types.values()
    )


def test_schema_inference_respects_sample_size_and_overrides(spark, tmp_path):
    input_dir = write_files(
        tmp_path,
        {
            "a.csv": "\ufeffx,Y\n" + "1,01\n" * 100 + "abc,02\n",
            "b.csv": "other\n1,2.5\n",
        },
    )
    assert infer_schema(spark, input_dir).simpleString() == "struct<x:bigint,Y:bigint>"
    assert (
        infer_schema(spark, input_dir, sample_rows=None).simpleString()
        == "struct<x:string,Y:double>"
    )
    assert (
        infer_schema(spark, input_dir, overrides={"y": "string"}).simpleString()
        == "struct<x:bigint,Y:string>"
    )
    with pytest.raises(ValueError, match="no column z"):
        infer_schema(spark, input_dir, overrides={"z": "string"})


def test_load_datasets_handles_special_characters_and_name_collisions(
    spark, tmp_path, database
):
    files = {
        "sections/a.csv": 'id,"Is live",Sort.Order,,ID,ID_5\n1,true,2.5,a,b,c\n',
        "a b/a.csv": "only,header\n",
        "a.b/a.csv": "x\n1\n",
        "Shop/a.csv": "x\n2\n",
        "shop/a.csv": "x\n3\n",
        "sections_rejects/a.csv": "x\n4\n",
        "broken/a.csv": '"x\n5\n',
    }
    results = load_datasets(
        spark, write_files(tmp_path / "in", files), database, str(tmp_path / "landing")
    )
    assert spark.table(f"{database}.sections").columns == [
        "id",
        "Is live",
        "Sort.Order",
        "column_4",
        "ID_5_",
        "ID_5",
    ]
    assert [
        collect_rows(results[name].rows)
        for name in ("a.b", "Shop", "shop", "sections_rejects")
    ] == [[(n,)] for n in (1, 2, 3, 4)]
    assert "broken" not in results
    empty_profile = ("string", 0, 0, 0, None, None)
    assert_same_rows(
        profile_tables(spark, {"empty": results["a b"].rows}),
        [("empty", 1, *empty_profile), ("empty", 2, *empty_profile)],
    )


def test_rejects_invalid_arguments(spark, tmp_path, database):
    input_dir = write_files(tmp_path / "orders", {"a.csv": '"h\n'})
    for path, database_name in [
        ("", database),
        (input_dir, " "),
        (input_dir, None),
        (input_dir, database),
    ]:
        with pytest.raises(ValueError):
            load_csv(spark, path, database_name)
    with pytest.raises(FileNotFoundError):
        load_csv(spark, f"{input_dir}/missing.csv", database)
    assert not spark.catalog.databaseExists(database)


def test_detects_delimiter_per_dataset(spark, tmp_path, database):
    root = write_files(tmp_path, {"a/1.csv": "x;y\n1;2,5\n", "b/1.csv": "x\ty\n3\t4\n"})
    results = load_datasets(spark, root, database, delimiter=None)
    assert {name: collect_rows(result.rows) for name, result in results.items()} == {
        "a": [(1, "2,5")],
        "b": [(3, 4)],
    }


@pytest.mark.parametrize("block_bytes", [1, 30, 10_000])
def test_lines_are_numbered_across_blocks(spark, tmp_path, block_bytes):
    lines_df = read_numbered_data_lines(
        spark,
        write_files(tmp_path, {"a.csv": CSV_CONTENT, "b.txt": CSV_CONTENT}),
        block_bytes,
    )
    expected = list(enumerate(CSV_CONTENT.split(b"\n"), 1))[1:]
    assert_same_rows(lines_df.selectExpr("file_line", "binary(line_text)"), expected)


def test_resolves_columns_by_name_per_file(spark, tmp_path, database):
    files = {
        "sales/a.csv": "ID,Price,tag,tag\n1,2.5,x,y\n",
        "sales/b.csv": '\ufefftag;extra;price;TAG;id\np;?;3;q;2\np;?;dear;q;2\np;?\n"p;?;3;q;2\n',
        "sales/c.csv": "tag\tid\n r \t3\n",
        "sales/d.csv": "other,names\n4,5\n",
        "unreadable/a.csv": '"id\n1\n',
    }
    root = write_files(tmp_path / "in", files)
    for _ in range(2):
        results = load_datasets_by_name(
            spark, root, database, str(tmp_path / "landing")
        )
    assert_same_rows(
        spark.table(f"{database}.sales"),
        [(1, 2.5, "x", "y"), (2, 3.0, "p", "q"), (3, None, "r", None)],
    )
    assert_same_rows(
        get_line_outcomes(spark, results),
        [
            ("sales", "a.csv", 2, None, [2.5], ["1", "x", "y"]),
            ("sales", "b.csv", 2, None, [3.0], ["2", "p", "q"]),
            ("sales", "b.csv", 3, "cast", None, None),
            ("sales", "b.csv", 4, "field_count", None, None),
            ("sales", "b.csv", 5, "quote", None, None),
            ("sales", "c.csv", 2, None, [None], ["3", "r", None]),
            ("sales", "d.csv", 2, "header", None, None),
            ("unreadable", "a.csv", 2, "header", None, None),
        ],
    )
