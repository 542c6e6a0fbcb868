"""Sequential brute-force reference implementations that define the expected results of the distributed jobs."""

import csv
import io
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations


def assemble_export_files(export_lines: list[tuple]) -> dict[str, bytes]:
    lines_by_file = defaultdict(list)
    for file_name, _, raw_bytes in sorted(export_lines):
        lines_by_file[file_name].append(raw_bytes + b"\n")
    return {file_name: b"".join(lines) for file_name, lines in lines_by_file.items()}


def decode_lossy(raw: bytes) -> str:
    return bytes(byte for byte in raw if byte).decode("utf-8", "replace")


def detect_encoding(raw: bytes) -> str:
    for encoding in ("UTF-8", "UTF-16BE", "UTF-16LE"):
        if raw.startswith("\ufeff".encode(encoding)):
            return encoding
    nul_counts = Counter(
        (first == 0, second == 0) for first, second in zip(raw[::2], raw[1::2])
    )
    for encoding, nul_pattern in (
        ("UTF-16BE", (True, False)),
        ("UTF-16LE", (False, True)),
    ):
        if 2 * nul_counts[nul_pattern] > nul_counts.total():
            return encoding
    valid = raw.replace(b"\0", b"").decode("utf-8", "ignore")
    return (
        "ISO-8859-1"
        if len(decode_lossy(raw)) - len(valid) > sum(char > "\x7f" for char in valid)
        else "UTF-8"
    )


def transcode_to_utf8(raw: bytes) -> bytes:
    """Transcode file contents from the detected encoding to UTF-8."""
    encoding = detect_encoding(raw)
    aligned_bytes = raw[: len(raw) // 2 * 2] if "16" in encoding else raw
    text = (
        decode_lossy(raw)
        if encoding == "UTF-8"
        else aligned_bytes.decode(encoding, "replace")
    )
    return text.replace("\0", "").removeprefix("\ufeff").encode()


def detect_delimiter(raw: bytes) -> tuple[str, int]:
    lines = [
        "".join(line.split('"')[::2])
        for line in decode_lossy(raw)[:2048].split("\n")
        if line
    ]
    candidates = [
        candidate for candidate in ",\t;|: " if lines and candidate in lines[0]
    ]
    if not candidates:
        return ",", 1
    best = max(
        candidates,
        key=lambda sep: sum(line.count(sep) == lines[0].count(sep) for line in lines),
    )
    return best, lines[0].count(best) + 1


def parse_csv_records(raw: bytes) -> list[list[str]]:
    """Parse an export's header and data records with Python's built-in CSV reader."""
    csv.field_size_limit(1 << 30)
    return list(
        filter(
            None,
            csv.reader(
                io.StringIO(decode_lossy(raw), newline=""),
                delimiter=detect_delimiter(raw)[0],
            ),
        )
    )


def format_csv_line(values: list[str], delimiter: str) -> str:
    special_chars = {delimiter, '"', "\r", "\n"}
    fields = [
        '"' + value.replace('"', '""') + '"' if special_chars & set(value) else value
        for value in values
    ]
    return delimiter.join(fields) or '""'


def prepare_lines(raw: bytes) -> list[str]:
    """Return the header and data lines expected in an export's part files."""
    delimiter = detect_delimiter(raw)[0]
    return [
        format_csv_line(
            [re.sub("\n", " ", value) if record_no else value for value in record],
            delimiter,
        )
        for record_no, record in enumerate(parse_csv_records(raw))
    ]


def parse_csv_line(line: str, delimiter: str = ",") -> list[str | None] | None:
    """Parse a CSV line into values one character at a time. Return None if its quoting is malformed."""
    padding = " \t\r".replace(delimiter, "")
    values, value, state = [], "", "start"
    for char in line + delimiter:
        if state == "quoted":
            value, state = (
                (value, "quote seen") if char == '"' else (value + char, "quoted")
            )
        elif state == "quote seen" and char == '"':
            value, state = value + char, "quoted"
        elif char == delimiter:
            values.append(value.rstrip(padding) if state == "plain" else value)
            value, state = "", "start"
        elif state in ("quote seen", "closed"):
            if char not in padding:
                return None
            state = "closed"
        elif state == "start" and char == '"':
            state = "quoted"
        elif state == "plain" or char not in padding:
            value, state = value + char, "plain"
    return (
        None
        if state == "quoted"
        else [None if value in ("", "NULL") else value for value in values]
    )


def validate_record(
    line: str, delimiter: str
) -> tuple[tuple | None, str | None, str | None]:
    """Validate a search log line and return (row, reason, column_name)."""
    values = parse_csv_line(line, delimiter)
    if values is None or len(values) != 8:
        return None, "quote" if values is None else "field_count", None
    for index, name in ((6, "searchs"), (7, "sessions")):
        if values[index] is not None:
            if not re.fullmatch(
                r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *",
                values[index],
            ):
                return None, "cast", name
            values[index] = int(Decimal(values[index]).to_integral_value(ROUND_HALF_UP))
            if not -(2**63) <= values[index] < 2**63:
                return None, "cast", name
    return tuple(values), None, None


def parse_header(header: str, delimiter: str) -> list[str]:
    return [
        (name or "").replace("\ufeff", "").lower()
        for name in parse_csv_line(header, delimiter) or []
    ]


def cast_value(text: str | None, dtype: str) -> object:
    """Cast a field to `dtype`. Raise ValueError if the cast fails."""
    if text is None or dtype == "string":
        return text
    if dtype == "boolean":
        return bool(["false", "true"].index(text.strip(" ").lower()))
    if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})? *", text):
        if dtype == "double" and abs(float(text)) != float("inf"):
            return float(text)
        if (
            dtype == "bigint"
            and -(2**63)
            <= (number := int(Decimal(text).to_integral_value(ROUND_HALF_UP)))
            < 2**63
        ):
            return number
    raise ValueError(text)


def validate_lines_by_header(
    lines: list[str], delimiter: str, columns: list[tuple[str, str]]
) -> list[tuple]:
    """Return (reason, row) for each data line, matching header fields by name to the (name, type) `columns`."""
    header = parse_header(lines[0], delimiter)
    results = []
    for line in lines[1:]:
        values = parse_csv_line(line, delimiter)
        if not set(header) & {name for name, _ in columns}:
            results.append(("header", None))
        elif values is None or len(values) != len(header):
            results.append(("quote" if values is None else "field_count", None))
        else:
            by_column = {
                name: iter(
                    [value for field, value in zip(header, values) if field == name]
                )
                for name, _ in columns
            }
            try:
                results.append(
                    (
                        None,
                        tuple(
                            cast_value(next(by_column[name], None), dtype)
                            for name, dtype in columns
                        ),
                    )
                )
            except ValueError:
                results.append(("cast", None))
    return results


def validate_exports(export_lines: list[tuple]) -> list[tuple]:
    """Prepare and validate each data record, returning (file_name, record_no, row, reason, column_name)."""
    results = []
    for name, raw in assemble_export_files(export_lines).items():
        delimiter, lines = detect_delimiter(raw)[0], prepare_lines(raw)[1:]
        results += [
            (name, record_no, *validate_record(line, delimiter))
            for record_no, line in enumerate(lines, 1)
        ]
    return results


def assign_part_numbers(sizes: list[int], capacity: int) -> list[int]:
    part_numbers, remaining = [0], -1
    for size in sizes:
        fits = size <= remaining
        part_numbers.append(part_numbers[-1] + (not fits))
        remaining = (remaining if fits else capacity) - size
    return part_numbers[1:]


def is_one_edit_apart(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if a == b or len(long) - len(short) > 1:
        return False
    first_diff = next(
        (index for index, pair in enumerate(zip(short, long)) if pair[0] != pair[1]),
        len(short),
    )
    return long[first_diff + 1 :] == short[first_diff + (len(short) == len(long)) :]


def find_typo_pairs(texts: set[tuple[str, str]]) -> list[tuple]:
    """Return all pairs of (language, text) entries with the same language and an edit distance of 1."""
    by_language = defaultdict(list)
    for entry in texts:
        by_language[entry[0]].append(entry)
    return [
        (a, b)
        for entries in by_language.values()
        for a, b in combinations(entries, 2)
        if is_one_edit_apart(a[1], b[1])
    ]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        small, large = sorted((components[a], components[b]), key=len)
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    return components


def find_routes_to_spanish(translations: list[tuple]) -> list[tuple]:
    graph = defaultdict(set)
    for source_lang, target_lang, text, translated, _ in translations:
        if None not in (source_lang, target_lang, text, translated):
            graph[source_lang, text].add((target_lang, translated))
    routes = []
    for start in [start for start in graph if start[0] != "es"]:
        visited, frontier, hops = {start}, {start}, 0
        while frontier and not any(language == "es" for language, _ in frontier):
            frontier, hops = {
                neighbour for node in frontier for neighbour in graph.get(node, ())
            } - visited, hops + 1
            visited |= frontier
        if frontier:
            routes.append(
                (
                    *start,
                    hops,
                    max(text for language, text in frontier if language == "es"),
                )
            )
    return routes


def get_spanish_pairs(translations: list[tuple]) -> set[tuple]:
    triples = {
        (source, text, translated)
        for source, target, text, translated, _ in translations
        if target == "es"
    }
    return {triple for triple in triples if None not in triple}


def split_words(text: str) -> list[str]:
    return [word for word in text.split(" ") if word]


def word_probabilities(pairs: set[tuple], iterations: int) -> list[tuple]:
    probabilities = defaultdict(lambda: 1.0)
    for _ in range(iterations):
        expected_counts, source_totals = Counter(), Counter()
        for language, text, translated in pairs:
            for spanish in split_words(translated):
                weights = [
                    (source, probabilities[language, source, spanish])
                    for source in split_words(text)
                ]
                total_weight = sum(weight for _, weight in weights)
                for source, weight in weights:
                    expected_counts[language, source, spanish] += weight / total_weight
                    source_totals[language, source] += weight / total_weight
        probabilities = {
            key: value / source_totals[key[:2]]
            for key, value in expected_counts.items()
        }
    return [(*key, value) for key, value in probabilities.items()]
