"""Seeded generators for adversarial tables full of edge cases. All text, including malformed text, is synthetic."""

import random
from datetime import datetime, timedelta

NUMBER_LIKE = [
    *(
        "7",
        "007",
        " 7 ",
        "+5",
        "-2.5",
        "2.5",
        "1.",
        ".5",
        "1e5",
        "1E-2",
        "0e999",
        "1e37",
        "1e38",
        "9" * 38,
        "9" * 39,
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "1e1000",
        "NaN",
        "1_000",
        "1f",
        "١٢٣",
        "7\t",
        "1/2",
        ".",
        "-",
    ),
]
DATES = [
    "2024-02-30",
    "2024-3-5",
    "05/03/2024",
    "2024-03-05 10:00",
    "2024-03-05\n",
    " 2024-03-05",
    "0000-01-01",
    "",
    None,
]
COUNTRIES = [
    *[
        ("Spain", "ES"),
        ("España", "ES"),
        ("Congo", "CG"),
        ("Congo", "CD"),
        ("France", "FR"),
        ("France", "FR"),
    ],
    *[
        ("Namibia", "NA"),
        ("Nowhere", None),
        ("Nowhere", "ZZ"),
        (None, "XX"),
        ("", ""),
        ("Éire", "IE"),
        ("Unused", "UN"),
    ],
]
LOCALES = [
    "en_GB",
    " EN _us",
    "fr",
    "fr_Latn_FR",
    "es_ES",
    "de_DE",
    "tr_TR",
    "en-US",
    "\ten_GB",
    "_GB",
    "",
    None,
]
DEVICES = [
    "mobile-ios",
    "mobile-ios-17",
    "desktop",
    "-linux",
    "app-",
    "a--b",
    " Mobile - iOS",
    "",
    None,
]
EDGE_CASE_QUERIES = [
    "",
    " ",
    "red dress",
    "Red Dress ",
    'tv 27", "new"',
    "a,b",
    "line\nbreak",
    "cr\rhere",
    "👗 робa",
    "\uffff",
    None,
]


def generate_adversarial_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abé👗", k=rng.randint(4, 6))) for _ in range(250)]
    phrases = [
        " ".join(rng.choices(words[:12], k=rng.randint(1, 4))) for _ in range(40)
    ]
    queries = [
        *words,
        *phrases,
        *NUMBER_LIKE,
        *EDGE_CASE_QUERIES * 8,
        "long " * 600,
        "long " * 300 + "lung " + "long " * 299,
    ]
    return {
        "search_records": _generate_search_records(rng, queries),
        "countries": COUNTRIES,
        "translations": _generate_translations(
            rng, [*words[:40], *phrases, *NUMBER_LIKE[:3], *EDGE_CASE_QUERIES]
        ),
        "export_lines": export_lines(rng, files=24),
        "upload_lines": _generate_upload_lines(rng),
    }


def export_lines(rng: random.Random, files: int) -> list[tuple]:
    fragments = [
        b"a",
        b"bc",
        b" ",
        b'"',
        b'"',
        b'""',
        b"\r",
        b"\0",
        b"\xff",
        b"\xc3\0\xb1",
        b"\xe2\x82",
        b"\\",
        b"NULL",
        b"1",
    ]
    lines_by_file = {
        "blank.csv": [b"", b"\r", b"\0"],
        "_header only.csv": [b"a;b"],
        "marked": [b'\xef\xbb\xbf"a', b'b",c'],
    }
    for file_index in range(files):
        delimiter = rng.choice([b",", b";", b"\t", b"|", b":", b" "])
        valid_line = delimiter.join(
            [
                b"2024-03-05",
                b"Spain",
                b"app-ios",
                b" MAN",
                b"en_GB",
                b'" red\tdress"',
                b"2.5",
                b"1",
            ]
        )
        fuzzed_lines = [
            b"".join(rng.choices([*fragments, *[delimiter] * 5], k=rng.randint(0, 9)))
            for _ in range(rng.randint(0, 60))
        ]
        header = [delimiter.join([b"h"] * 8)] if file_index % 4 else []
        lines_by_file[f"año 5%: [{file_index}].csv"] = header + [
            rng.choice([line, line, valid_line]) for line in fuzzed_lines
        ]
    return _assign_line_numbers(
        rng, {(name,): lines for name, lines in lines_by_file.items()}
    )


def generate_csv_line(rng: random.Random, delimiter: str = ",") -> str:
    fragments = [
        "a",
        "é👗",
        " ",
        "\t",
        "\r",
        '"',
        '""',
        '"x"',
        f'"{delimiter} "',
        "NULL",
        '"NULL"',
        "null",
        "\\",
        "\u2028",
    ]
    return "".join(rng.choices([*fragments, *[delimiter] * 7], k=rng.randint(0, 8)))


def _generate_timestamp(rng: random.Random) -> datetime | None:
    midnight = datetime(2024, 3, 9) + timedelta(
        days=rng.choice([0, 1, 2, 9, 22, 83, 84, 85, 100])
    )
    offset = rng.choice(
        [timedelta(0), timedelta(hours=2, minutes=30), timedelta(microseconds=-1)]
    )
    return None if rng.random() < 0.05 else midnight + offset


def _generate_search_records(rng: random.Random, queries: list) -> list[tuple]:
    valid_dates = [
        f"2024-{month:02d}-{day:02d}" for month in (3, 5, 6) for day in range(4, 30, 2)
    ]
    country_names = [name for name, _ in COUNTRIES[:-1]] + [
        "spain",
        " ÉIRE ",
        "Atlantis",
    ]
    counts = [None, -1, 0, 1, 1, 2, 3, 9, 10, 500]
    rows = []
    for _ in range(1500):
        query = "search here" if rng.random() < 0.3 else rng.choice(queries)
        row = (
            rng.choice(valid_dates * 2 + DATES),
            rng.choice(country_names),
            rng.choice(DEVICES),
            rng.choice(["MAN", "man ", "", None]),
        )
        row += (rng.choice(LOCALES + LOCALES[:1] * 8), query)
        for _ in range(rng.choice([1, 1, 2, 3])):
            rows += [
                (*row, rng.choice(counts), rng.choice(counts), _generate_timestamp(rng))
            ] * rng.choice([1, 1, 1, 2])
    rng.shuffle(rows)
    return [*rows, (None,) * 9, (None,) * 9]


def _generate_translations(rng: random.Random, texts: list) -> list[tuple]:
    source_langs = ["en", "en", "fr", "de", "es", "tr", "EN", None]
    target_langs = ["es", "es", "en", "en", "fr", "de", "ES", None]
    rows = [
        (
            rng.choice(source_langs),
            rng.choice(target_langs),
            *rng.choices(texts, k=2),
            _generate_timestamp(rng),
        )
        for _ in range(900)
    ]
    return rows + rows[:50]


def _generate_upload_lines(rng: random.Random) -> list[tuple]:
    def sample_field(choices: list[str]) -> str:
        return rng.choice(
            [*choices[:2] * len(choices), *choices, "", "NULL", f'" {choices[0]} "']
        )

    def generate_record_line() -> str:
        text = rng.choice(["007", '" a, ""b"" "', generate_csv_line(rng)])
        line_end = rng.choice(["", "\r"])
        return f"2024-03-05, Spain ,app-ios,MAN,en_GB,{text},{sample_field(NUMBER_LIKE)},{sample_field(NUMBER_LIKE)}{line_end}"

    def generate_stats_line() -> str:
        flags = ",".join(sample_field(["true", "FALSE", "yes", "1"]) for _ in range(2))
        numbers = ",".join(sample_field(NUMBER_LIKE) for _ in range(3))
        timestamp = sample_field(
            [
                "2024-03-10 02:30:00",
                "2024-03-31 02:30:00",
                "2024-02-30 00:00:00",
                "2024-03-05 24:00:00",
                "2024-03-05",
            ]
        )
        return f"2024-03-05,00{rng.randint(1, 9)},NA,{numbers},{flags},,{sample_field(NUMBER_LIKE)},{timestamp},note"

    header = "A,B,C,D,E,F,G,H"
    records = [generate_record_line() for _ in range(150)]
    files = {
        ("records", "a.csv"): [header, *records, "", header],
        ("records", "_b.CSV"): ["a,b,c,d,e,f,g,h", *records, "", header],
        ("records", "c (1).csv"): ['B, "A",C,D,E,F,G,H\r', "", header, *records],
        ("records", "d.csv"): ['"A,B', *(generate_csv_line(rng) for _ in range(200))],
        ("records", "é 5%: [1].csv"): [header],
        ("records", "f.csv"): ["x", "\ufeff" + records[0], "nul\0kept"],
        ("records", "a.csv.bak"): [header, records[0]],
        ("records/archive", "a.csv"): [header, records[0]],
        ("item_stats", "stats.csv"): [
            ",".join("ABCDEFGHIJKL"),
            *(generate_stats_line() for _ in range(300)),
        ],
        ("countries", "countries.csv"): [
            "C,I",
            "Spain,ES",
            " Congo ,CG",
            '"spain",ES',
            "Atlantis,",
            "Namibia,NA",
            "bad",
            "France,FR",
        ],
        ("late surprise", "1.csv"): [
            "id,rate,ok,,ID,a.b `c`",
            *(f"{n},{n}.5,true,,{2**62 + n},-0.0" for n in range(101)),
        ],
        ("late surprise", "2.csv"): [
            "other",
            "x,1,true,,1,0",
            "2.5,1e999,true,,1,0",
            "2.5,,False,z,1,0",
        ],
        ("late.surprise", "ñ: {1}.csv"): ["only,header"],
        ("Records", "a.csv"): ["wide", "9223372036854775808", "1"],
        ("broken", "a.csv"): ['"open', "1"],
        ("notes", "readme.txt"): ["no", "dataset"],
    }
    return _assign_line_numbers(rng, files)


def _assign_line_numbers(rng: random.Random, files: dict[tuple, list]) -> list[tuple]:
    """Number each file's lines from a random offset, with small and very large gaps, and return the rows shuffled."""
    rows = []
    for file_key, lines in files.items():
        line_no = rng.choice([-5000, 0, 4090])
        for line in lines:
            line_no += rng.choice([1, 1, 1, 2, 3000, 2**55])
            rows.append((*file_key, line_no, line))
    rng.shuffle(rows)
    return rows
