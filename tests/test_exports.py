"""Compare raw export parsing with Python's codec and CSV reader. All corrupt bytes are synthetic test data."""

import random
from collections import defaultdict
from urllib.parse import unquote

import pytest

from searchlake.ingest import exports, queries, quoted_scan
from searchlake.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.hostile import export_lines
from tests.support import (
    assert_same_rows,
    get_data_dir,
    get_physical_plan,
    collect_rows,
    read_table_rows,
    write_files,
    write_tables,
)


def is_invalid(raw: bytes) -> bool:
    return brute_force.decode_lossy(raw).encode() != bytes(filter(None, raw))


def read_export_files(data_dir: str) -> dict[str, bytes]:
    return brute_force.assemble_export_files(read_table_rows(data_dir, "export_lines"))


def expected_records(files: dict[str, bytes]) -> list[tuple]:
    return [
        (name, *record)
        for name, raw in files.items()
        for record in enumerate(brute_force.parse_csv_records(raw)[1:], 1)
    ]


def test_strip_nul_bytes_writes_ordered_copies(spark, tables, tmp_path):
    write_files(tmp_path / "copies", {"file_name=old.csv/part-0.txt": "stale"})
    cleaned_df = queries.strip_nul_bytes(spark, tables, str(tmp_path / "copies"))
    lines = read_table_rows(tables, "export_lines")
    assert_same_rows(
        cleaned_df,
        [
            (name, line_no, bytes(filter(None, raw)), raw.count(0))
            for name, line_no, raw in lines
        ],
    )
    copies = {
        unquote(partition_dir.name.removeprefix("file_name=")): b"".join(
            part_file.read_bytes() for part_file in sorted(partition_dir.glob("part-*"))
        )
        for partition_dir in (tmp_path / "copies").glob("file_name=*")
    }
    assert copies == {
        name: bytes(filter(None, raw))
        for name, raw in read_export_files(tables).items()
    }


def test_strip_nul_bytes_never_overwrites_its_input(spark, tmp_path):
    data_dir = write_tables(tmp_path, export_lines=[("a.csv", 1, b"a")])
    with pytest.raises(ValueError, match="overlaps"):
        queries.strip_nul_bytes(spark, data_dir, data_dir)


def test_repair_encoding(spark, tables):
    lines = read_table_rows(tables, "export_lines")
    expected = [
        (name, line_no, brute_force.decode_lossy(raw), is_invalid(raw))
        for name, line_no, raw in lines
    ]
    assert_same_rows(queries.repair_encoding(spark, tables), expected)


def test_detect_delimiter(spark, tables):
    expected = [
        (name, *brute_force.detect_delimiter(raw))
        for name, raw in read_export_files(tables).items()
    ]
    assert_same_rows(queries.detect_delimiter(spark, tables), expected)


def test_delimiter_sample_ends_after_2048_code_points(spark):
    files = {
        "just in": [b"a,b;c", "👗".encode() * 2040, b";"],
        "just out": [b"a,b;c", "👗".encode() * 2041, b";"],
        "late start": [b""] * 2046 + [b"a|b|c"],
        "too late": [b""] * 2048 + [b"a|b|c"],
    }
    lines = [
        (name, 3 * i, line) for name in files for i, line in enumerate(files[name])
    ]
    delimiters_df = exports.detect_delimiters_from_lines(
        spark.createDataFrame(lines, SCHEMAS["export_lines"])
    )
    assert_same_rows(
        delimiters_df,
        [
            ("just in", ";", 2),
            ("just out", ",", 2),
            ("late start", "|", 2),
            ("too late", ",", 1),
        ],
    )


def test_csv_quoted_scan(spark, tables):
    assert_same_rows(
        queries.csv_quoted_scan(spark, tables),
        expected_records(read_export_files(tables)),
    )


def test_export_lines_are_shuffled_once(spark):
    lines_df = read_table(spark, get_data_dir("sf0.1"), "export_lines")
    assert (
        get_physical_plan(exports.group_lines_into_blocks(lines_df)).count("Exchange")
        == 1
    )
    plan = get_physical_plan(exports.parse_records_from_lines(lines_df))
    assert (
        plan.count("Exchange hashpartitioning") == 1
    ), "only for the records that cross a block's edge"


@pytest.mark.parametrize(
    "line_no", ["id", "id * 10000", "IF(id = 0, -9000000000000000000, id)"]
)
def test_block_size_is_bounded_regardless_of_line_numbering(spark, line_no):
    lines_df = spark.range(5000).selectExpr(
        "'a' file_name", f"{line_no} line_no", "binary(lpad(id, 99, '0')) raw_bytes"
    )
    blocks = [
        text
        for _, _, text in sorted(
            collect_rows(exports.group_lines_into_blocks(lines_df, block_bytes=50_000))
        )
    ]
    assert 10 <= len(blocks) <= 18 and max(map(len, blocks)) <= 50_000
    assert "".join(blocks) == "".join(f"{i:099d}\n" for i in range(5000))


def test_oversized_record_raises_instead_of_truncating(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(quoted_scan, "MAX_RECORD_BYTES", 200)
    valid_dir = write_files(
        tmp_path / "sound", {"a.csv": "h\n" + '"two\nlines"\n' * 100}
    )
    assert (
        exports.read_records_from_files(spark, valid_dir, block_bytes=1).count() == 101
    )
    unclosed_quote_dir = write_files(
        tmp_path / "unclosed", {"a.csv": 'h\n1\n"open\n' + "line\n" * 100}
    )
    with pytest.raises(Exception, match="record 2 of a.csv is longer than 200 bytes"):
        exports.read_records_from_files(spark, unclosed_quote_dir, block_bytes=20)


def test_reads_file_records_without_join(spark, tmp_path):
    assert "Join" not in get_physical_plan(
        exports.read_records_from_files(
            spark, write_files(tmp_path, {"a.csv": "a,b\n"})
        )
    )


@pytest.mark.parametrize("block_bytes", [1, 40, 100_000])
def test_file_records_are_independent_of_block_size(spark, tmp_path, block_bytes):
    files = brute_force.assemble_export_files(
        export_lines(random.Random(block_bytes), files=150)
    )
    records_df = exports.read_records_from_files(
        spark, write_files(tmp_path, files), block_bytes=block_bytes
    )
    assert_same_rows(exports.data_records(records_df), expected_records(files))


def test_quoting_rules(spark, tmp_path):
    cases = {
        b"1,n\0ul": "nul",
        b"2,\xc3\0\xb1": "ñ",
        b'3,\0"p,q"': "p,q",
        b"4,bad\xff\xfe": "bad\ufffd\ufffd",
        b'5,"l1\r\n\n6,l2"': "l1\r\n\n6,l2",
        b'6,"x ""y"", z" tail"': 'x "y", z tail"',
        b'7,"c:\\"': "c:\\",
        b'8,27" tv': '27" tv',
        b'9,"never closed': "never closed\n",
    }
    path = write_files(tmp_path, {"a.csv": b"\n".join([b"a,b", *cases, b""])})
    records = sorted(
        collect_rows(exports.data_records(exports.read_records_from_files(spark, path)))
    )
    assert [fields[1] for _, _, fields in records] == list(cases.values())


@pytest.mark.parametrize("part_bytes", [60, 65_536])
def test_size_part_manifest(spark, tables, part_bytes):
    parts = defaultdict(list)
    for name, raw in read_export_files(tables).items():
        sizes = [
            sum(len(value.encode()) + 1 for value in record) - 1
            for record in brute_force.parse_csv_records(raw)
        ]
        for record_no, part_no in enumerate(
            brute_force.assign_part_numbers(sizes, part_bytes)
        ):
            parts[name, part_no] += [(record_no, sizes[record_no])] if record_no else []
    expected = [
        (*part, len(rows), rows[0][0] if rows else None, sum(size for _, size in rows))
        for part, rows in parts.items()
    ]
    assert_same_rows(queries.size_part_manifest(spark, tables, part_bytes), expected)


def test_export_damage_profile(spark, tables):
    expected = []
    for name, raw in read_export_files(tables).items():
        header, *records = brute_force.parse_csv_records(raw) or [[]]
        line_stats = (
            raw.count(b"\n"),
            len(raw),
            raw.count(0),
            sum(map(is_invalid, raw.split(b"\n"))),
        )
        n_multiline = sum("\n" in "".join(record) for record in records)
        n_ragged = sum(len(record) != len(header) for record in records)
        max_field_length = max(
            (len(value) for record in records for value in record), default=0
        )
        expected.append(
            (name, *line_stats, len(records), n_multiline, n_ragged, max_field_length)
        )
    assert_same_rows(queries.export_damage_profile(spark, tables), expected)


def test_export_rejects(spark, tables):
    lines = {
        name: brute_force.prepare_lines(raw)
        for name, raw in read_export_files(tables).items()
    }
    validated = brute_force.validate_exports(read_table_rows(tables, "export_lines"))
    expected = [
        (name, line_no, *error, lines[name][line_no])
        for name, line_no, row, *error in validated
        if row is None
    ]
    assert_same_rows(queries.export_rejects(spark, tables), expected)


def test_detects_encoding_despite_corrupt_bytes(spark, tmp_path):
    text = "name,city\n" + "España,Málaga\n" * 3 + "Peru,Lima\n" * 20
    files = {
        encoding: text.encode(encoding) + b"\xff\n\0\0\n\xc3\xb1"
        for encoding in ("utf-8", "latin-1", "utf-16")
    }
    lines = [
        (name, *line)
        for name, raw in (files | {"blank": b""}).items()
        for line in enumerate(raw.split(b"\n"))
    ]
    encodings_df = queries.export_encodings(
        spark, write_tables(tmp_path, export_lines=lines)
    )
    assert_same_rows(
        encodings_df.select("file_name", "encoding"),
        [*zip(files, files), ("blank", "utf-8")],
    )
    assert ("utf-8", 27, 1, 4, 1, "utf-8") in collect_rows(encodings_df)
