"""Delimiter detection from a sample at the start of each file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate delimiters, most likely first.
CANDIDATES = (",", "\t", ";", "|", ":", " ")
SAMPLE_CHARS = 2048
# Every line has at least one character (its LF), so the sample never spans more lines than this.
SAMPLE_LINES = SAMPLE_CHARS


def detect_delimiters(first_lines: DataFrame) -> DataFrame:
    """Detect each file's delimiter and return (file_name, delimiter, field_count).

    `first_lines` holds the first SAMPLE_LINES lines of each file as (file_name, line_no, line_text). Quoted text is
    ignored. Each candidate found in the first line is scored by how many sampled lines contain it the same number of
    times, and the highest score is chosen. A file with no candidate is treated as a single comma-separated column.
    """
    line_prefix = F.struct(
        "line_no",
        F.left(F.concat("line_text", F.lit("\n")), F.lit(SAMPLE_CHARS)).alias("text"),
    )
    sample = F.left(
        F.array_join(F.sort_array(F.collect_list(line_prefix))["text"], ""),
        F.lit(SAMPLE_CHARS),
    )
    lines = F.transform(
        F.array_remove(F.split(sample, "\n"), ""),
        lambda line: F.regexp_replace(line, '"[^"]*"?', ""),
    )
    samples = first_lines.groupBy("file_name").agg(lines.alias("lines"))

    scores = F.filter(
        F.transform(F.lit(list(CANDIDATES)), _score),
        lambda score: score["in_first_line"] > 0,
    )
    return samples.select("file_name", F.array_max(scores).alias("best")).select(
        "file_name",
        F.coalesce("best.delimiter", F.lit(CANDIDATES[0])).alias("delimiter"),
        (F.coalesce("best.in_first_line", F.lit(0)) + 1).alias("field_count"),
    )


def _score(candidate: Column, rank: Column) -> Column:
    def count_occurrences(line: Column) -> Column:
        return F.octet_length(line) - F.octet_length(F.replace(line, candidate))

    first_line_count = count_occurrences(F.get("lines", 0))
    return F.struct(
        F.size(
            F.filter("lines", lambda line: count_occurrences(line) == first_line_count)
        ).alias("agreeing_lines"),
        (-rank).alias("preference"),
        candidate.alias("delimiter"),
        first_line_count.alias("in_first_line"),
    )
