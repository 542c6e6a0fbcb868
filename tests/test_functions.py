import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType

from searchlake.functions import cleaning, csv_text, search, values
from tests import brute_force
from tests.hostile import generate_csv_line


def evaluate_column_function(spark, function, inputs, dtype="string"):
    return [
        row[0]
        for row in spark.createDataFrame([(value,) for value in inputs], f"x {dtype}")
        .select(function(F.col("x")))
        .collect()
    ]


def assert_function_outputs(spark, function, cases, dtype="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, dtype)))
        == cases
    )


def test_item_codes_are_numbers_with_at_most_38_integer_digits(spark):
    item_codes = [
        "00123",
        " 7 ",
        "+5",
        "-2.5",
        "1.",
        ".5",
        "1e5",
        "1e-999",
        "0e999",
        "1e37",
        "9" * 38 + ".4",
        "0" * 99 + "1",
    ]
    text_queries = [
        "1e38",
        "9" * 39,
        "9" * 38 + ".5",
        "1e1000",
        "1e9999999999",
        "NaN",
        "1_000",
        "1f",
        "١٢٣",
        "7\t",
        "7\n",
        ".",
        "",
        None,
    ]
    assert_function_outputs(
        spark,
        search.query_type,
        dict.fromkeys(item_codes, "REFERENCE")
        | dict.fromkeys([*text_queries, "1" * 50_000 + "x"], "TEXT"),
    )


def test_parses_device_and_locale(spark):
    assert_function_outputs(
        spark,
        search.device_kind,
        {"mobile-ios-17": "mobile", "desktop": "desktop", "-linux": "", None: None},
    )
    assert_function_outputs(
        spark,
        search.device_system,
        {"mobile-ios-17": "ios", "desktop": "", "a--b": "", " a - b": " b", None: None},
    )
    assert_function_outputs(
        spark,
        search.language_of,
        {" EN _US": "en", "en-US": "en-us", "\tfr": "\tfr", "_GB": "", None: None},
    )


@pytest.mark.parametrize(
    ("kind", "cases"),
    [
        ("string", {" a ": " a ", None: None}),
        (
            "bigint",
            {
                " 007 ": 7,
                "2.5": 3,
                "-2.5": -3,
                "1e3": 1000,
                "0e99": 0,
                str(-(2**63)): -(2**63),
                str(2**63): None,
            },
        ),
        (
            "bigint",
            {
                "9223372036854775807.4": 2**63 - 1,
                "9223372036854775807.5": None,
                "1,5": None,
                "\t1": None,
            },
        ),
        (
            "decimal(38,0)",
            {"9" * 38: Decimal("9" * 38), "9" * 39: None, "0.5": Decimal(1)},
        ),
        ("decimal(4,2)", {"1.005": Decimal("1.01"), "100": None}),
        (
            "double",
            {
                "1.": 1.0,
                " -.5e1 ": -5.0,
                "1e-999": 0.0,
                "1e999": None,
                "NaN": None,
                "Infinity": None,
                "1d": None,
            },
        ),
        ("boolean", {" TrUe ": True, "false": False, "yes": None, "1": None}),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-3-5": None,
                "0000-01-01": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
                "2024-03-10": None,
                "2024-03-10 24:00:00": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2024-03-10T02:30:00": None,
                "2024-03-10 23:59:60": None,
                "2024-03-10 02:30:00Z": None,
            },
        ),
    ],
)
def test_conversions_are_strict(spark, kind, cases):
    assert_function_outputs(
        spark, lambda text: values.convert(text, DataType.fromDDL(kind)), cases
    )


def test_rejects_unsupported_column_type(spark):
    with pytest.raises(ValueError, match="array<string>"):
        values.convert(F.col("x"), ArrayType(StringType()))


def test_invalid_utf8_replacement_matches_python(spark):
    # Synthetic corrupt input: random sequences of UTF-8 boundary bytes.
    rng = random.Random(0)
    boundary_bytes = bytes.fromhex(
        "00 41 7f 80 8f 90 9f a0 bd bf c0 c1 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    samples = [
        bytes(rng.choices(boundary_bytes, k=rng.randint(0, 7))) for _ in range(20_000)
    ]
    decoded = evaluate_column_function(
        spark, lambda raw: cleaning.decode(cleaning.strip_nul(raw)), samples, "binary"
    )
    assert decoded == [brute_force.decode_lossy(raw) for raw in samples]


def test_non_utf8_encodings(spark):
    assert_function_outputs(
        spark,
        lambda raw: cleaning.decode(raw, "cp1252"),
        {b"\xf1\x80": "ñ€", b"a\x81": "a\ufffd", b"": ""},
        "binary",
    )
    assert_function_outputs(
        spark,
        lambda raw: cleaning.has_invalid_bytes(raw, "cp1252"),
        {b"\xf1": False, b"\x81": True},
        "binary",
    )
    with pytest.raises(ValueError, match="ASCII"):
        cleaning.decode(F.col("x"), "utf-16")


@pytest.mark.parametrize("delimiter", [",", "\t", " ", "|", "^", "]"])
def test_line_fields_match_reference_parser(spark, delimiter):
    rng = random.Random(delimiter)
    lines = [generate_csv_line(rng, delimiter) for _ in range(5000)]
    expected = [brute_force.parse_csv_line(line, delimiter) for line in lines]
    assert (
        evaluate_column_function(
            spark, lambda line: csv_text.line_fields(line, delimiter), lines
        )
        == expected
    )


def test_csv_records_round_trip(spark):
    rng = random.Random(0)
    records = [
        [
            "".join(rng.choices('a;" \r\n\\', k=rng.randint(0, 4)))
            for _ in range(rng.randint(1, 4))
        ]
        for _ in range(3000)
    ]
    assert (
        evaluate_column_function(
            spark,
            lambda x: csv_text.record_fields(csv_text.csv_line(x, ";"), ";"),
            records,
            "array<string>",
        )
        == records
    )


def test_large_fields_and_records_do_not_overflow_stack(spark):
    value = 'a",' * 200_000
    line = brute_force.format_csv_line([value, *["b"] * 100_000], ",")
    assert evaluate_column_function(
        spark, lambda x: csv_text.line_fields(x)[0], [line]
    ) == [value]
    assert evaluate_column_function(
        spark,
        lambda x: csv_text.record_fields(csv_text.split_records(x, ",")[0], ",")[0],
        [line],
    ) == [value]


@pytest.mark.parametrize("delimiter", ["", ";;", "x", '"', "\n"])
def test_rejects_invalid_delimiter(spark, delimiter):
    with pytest.raises(ValueError, match="delimiter"):
        csv_text.line_fields(F.col("x"), delimiter)
