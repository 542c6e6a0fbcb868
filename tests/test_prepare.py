"""Tests for export preparation. All corrupt bytes are synthetic test data."""

import random

import pytest

from searchlake.ingest.encodings import (
    guess_file_encodings,
    read_records_with_detected_encoding,
)
from searchlake.ingest.exports import format_part_lines
from searchlake.plans.load import load_csv
from searchlake.plans.prepare import (
    prepare_exports,
    read_guessed_encodings,
    read_prepared_records,
)
from searchlake.sources import parts
from searchlake.workspace import materialize
from tests import brute_force
from tests.hostile import export_lines
from tests.support import (
    ADVERSARIAL_SPARK_CONFIG,
    assert_same_rows,
    fail_once,
    collect_rows,
    settings,
    snapshot_files,
    write_files,
)


@pytest.mark.parametrize("part_bytes", [10, 120, 400, 1 << 20])
def test_parts_respect_size_limit_and_preserve_all_records_in_order(
    spark, tmp_path, part_bytes
):
    files = brute_force.assemble_export_files(
        export_lines(random.Random(part_bytes), files=6)
    )
    output = tmp_path / "out"
    manifest = prepare_exports(
        spark, write_files(tmp_path / "in", files), str(output), part_bytes
    ).collect()
    assert snapshot_files(tmp_path / "in") == files

    expected = []
    for name, raw in files.items():
        lines = [line.encode() + b"\n" for line in brute_force.prepare_lines(raw)]
        records = brute_force.parse_csv_records(raw)
        manifest_parts = sorted(part for part in manifest if part.file_name == name)
        part_contents = [
            file.read_bytes() for file in sorted((output / "parts" / name).glob("*"))
        ]
        assert [part.part_no for part in manifest_parts] == list(
            range(1, len(part_contents) + 1)
        )
        assert (
            bool(lines)
            <= len(part_contents)
            <= 1 + 4 * sum(map(len, part_contents)) / part_bytes
        )
        remaining_indices = iter(range(1, len(lines)))
        for part, content in zip(manifest_parts, part_contents):
            record_indices = [next(remaining_indices) for _ in range(part.record_count)]
            assert content == b"".join(lines[index] for index in [0, *record_indices])
            assert len(content) == part.part_bytes and (
                len(content) <= part_bytes or len(record_indices) <= 1
            )
            expected += [
                (
                    name,
                    n,
                    part.part_no,
                    [" ".join(v.split("\n")) for v in records[n]],
                    len(lines[n]),
                )
                for n in record_indices
            ]
        assert next(remaining_indices, None) is None
    assert_same_rows(read_prepared_records(spark, str(output)), expected)


def test_large_record_does_not_shrink_other_parts(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {"a.csv": "h\n" + "123456789\n" * 500 + "x" * 990 + "\n" + "123456789\n" * 500},
    )
    assert prepare_exports(spark, source, str(tmp_path / "out"), 1000).count() <= 13


@pytest.mark.parametrize("part_bytes", [10_000, 400_000])
def test_parts_are_near_target_size_and_independent_of_spark_config(
    spark, tmp_path, part_bytes
):
    rng = random.Random(0)
    lengths = [
        part_bytes // 25 if rng.random() < 0.0001 else rng.randint(1, 19)
        for _ in range(part_bytes // 2)
    ]
    body = "".join("x" * length + "\n" for length in lengths)
    source = write_files(tmp_path / "in", {"a.csv": "h\n" + body})
    prepare_exports(spark, source, str(tmp_path / "first"), part_bytes)
    with settings(spark, ADVERSARIAL_SPARK_CONFIG):
        prepare_exports(spark, source, str(tmp_path / "second"), part_bytes)
    first, second = (
        snapshot_files(tmp_path / run / "parts" / "a.csv")
        for run in ("first", "second")
    )
    part_contents = [content for _, content in sorted(first.items())]
    assert (
        first == second
        and b"".join(content.removeprefix(b"h\n") for content in part_contents)
        == body.encode()
    )
    assert (
        0.94 * part_bytes < min(map(len, part_contents[:-1]))
        and max(map(len, part_contents)) <= part_bytes
    )


def test_rerun_after_interruption_overwrites_all_previous_output(
    spark, tmp_path, monkeypatch
):
    output = str(tmp_path / "out")
    prepare_exports(
        spark,
        write_files(tmp_path / "old", {"a.csv": "h\n1\n2\n3\n", "b.csv": "h\n4\n"}),
        output,
        4,
    )
    source = write_files(tmp_path / "new", {"a.csv": b'h;i\n"\xf1\n";2\n'}) + "/a.csv"
    fail_once(monkeypatch, parts, "write_note")
    with pytest.raises(InterruptedError):
        prepare_exports(spark, source, output)
    with pytest.raises(FileNotFoundError, match="no complete set"):
        read_prepared_records(spark, output)
    prepare_exports(spark, source, output, encoding="latin-1")
    assert snapshot_files(tmp_path / "out" / "parts", "part-*") == {
        "a.csv/part-00001.csv": "h;i\nñ ;2\n".encode()
    }


def test_load_csv_reads_directory_of_part_files(spark, tmp_path, database):
    prepare_exports(
        spark,
        write_files(tmp_path / "in", {"Sales.csv": 'id;note\n1;"a;\nb"\n2;c\n'}),
        str(tmp_path / "out"),
        16,
    )
    result = load_csv(
        spark, str(tmp_path / "out" / "parts" / "Sales.csv"), database, delimiter=None
    )
    assert (result.table, sorted(collect_rows(result.rows))) == (
        f"{database}.sales",
        [(1, "a; b"), (2, "c")],
    )


def test_rejects_invalid_arguments_before_writing(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.csv": "h\n"})
    output = str(tmp_path / "out")
    for args in [
        (" ", output),
        (source, ""),
        (source, output, 0),
        (source, output, -1),
        (source, source),
        (source, str(tmp_path)),
    ]:
        with pytest.raises(ValueError):
            prepare_exports(spark, *args)
    with pytest.raises(FileNotFoundError):
        prepare_exports(spark, f"{source}/missing.csv", output)
    assert list(snapshot_files(tmp_path)) == ["in/a.csv"]


def test_detects_encoding_per_file_and_transcodes_to_utf8(spark, tmp_path):
    # The three non-ASCII characters in `wide` each contain the newline byte 0x0A in UTF-16.
    latin = 'año;país\n"é\nü";ß\n'
    wide = "Ċ;ਅ😊\n"
    files = {
        "marked-8": (
            ("\ufeff" + latin).encode() + b"\xff;\xfe\xfd\xfc\xfb\xfa\xf9\n",
            "UTF-8",
        ),
        "marked-be": (("\ufeff" + latin + wide).encode("utf-16-be"), "UTF-16BE"),
        "bare-le": ((latin + wide).encode("utf-16-le") + b"\n", "UTF-16LE"),
        "legacy": (latin.encode("latin-1"), "ISO-8859-1"),
    }
    source = write_files(
        tmp_path / "in", {name: raw for name, (raw, _) in files.items()}
    )
    output = tmp_path / "out"
    prepare_exports(spark, source, str(output), encoding=None)
    assert_same_rows(
        read_guessed_encodings(spark, str(output)).drop("size"),
        [(n, files[n][1]) for n in files],
    )
    suffixes = {
        "marked-8": "\ufffd;" + "\ufffd" * 6 + "\n",
        "marked-be": wide,
        "bare-le": wide,
        "legacy": "",
    }
    expected = {
        f"{name}/part-00001.csv": f"año;país\né ü;ß\n{suffix}".encode()
        for name, suffix in suffixes.items()
    }
    assert snapshot_files(output / "parts", "part-*") == expected


@pytest.mark.parametrize("block_bytes", [37, 100_000])
def test_detected_encodings_and_records_are_independent_of_block_size(
    spark, tmp_path, block_bytes
):
    rng, files = random.Random(block_bytes), {}
    for name, raw in brute_force.assemble_export_files(
        export_lines(rng, files=60)
    ).items():
        text = (
            rng.choice(["", "\ufeff", "\0\ufeff"])
            + raw.decode("utf-8", "surrogateescape")
            + "\ud83d😊\u0a0a"
        )
        utf16_variants = [
            text.encode(encoding, "surrogatepass")
            for encoding in ("utf-16-le", "utf-16-be")
        ]
        files[name] = (
            rng.choice([raw, text.encode("latin-1", "replace"), *utf16_variants])
            + b"\n"
        )
    source = write_files(tmp_path, files)
    encodings_df = materialize(guess_file_encodings(spark, source, block_bytes))
    assert_same_rows(
        encodings_df.drop("size"),
        [(name, brute_force.detect_encoding(raw)) for name, raw in files.items()],
    )
    assert encodings_df.select("encoding").distinct().count() == 4
    lines_by_file = {
        name: brute_force.prepare_lines(brute_force.transcode_to_utf8(raw))
        for name, raw in files.items()
    }
    expected = [
        (name, *line) for name in files for line in enumerate(lines_by_file[name])
    ]
    assert_same_rows(
        format_part_lines(
            read_records_with_detected_encoding(encodings_df, source, block_bytes)
        ).drop("delimiter"),
        expected,
    )
