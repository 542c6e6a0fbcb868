"""Ingest jobs over the tables `export_lines` and `upload_lines` in the folder `sf_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.cleaning import DEFAULT_ENCODING
from searchlake.ingest import audits, exports, inference
from searchlake.ingest.typed_rows import validate_lines, get_rejected_lines
from searchlake.ingest.uploads import data_lines, dataset_lines, with_fields
from searchlake.sources.catalog import replace_table, scratch_table
from searchlake.sources.tables import RECORD_SCHEMA, read_table
from searchlake.workspace import make_scratch_path

RECORDS_DATASET = "records"


def strip_nul_bytes(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of each raw export without NUL bytes, and return the cleaned lines."""
    return exports.write_without_nul(
        read_table(spark, sf_dir, "export_lines"),
        output or make_scratch_path(spark, "cleaned"),
    )


def repair_encoding(
    spark: SparkSession, sf_dir: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Decode every export line into valid text, flagging the lines that had invalid bytes."""
    return exports.repair_lines(read_table(spark, sf_dir, "export_lines"), encoding)


def detect_delimiter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each export's delimiter and field count from its first lines."""
    return exports.detect_delimiters_from_lines(
        read_table(spark, sf_dir, "export_lines")
    )


def csv_quoted_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the exports into numbered string records; quoted fields may contain delimiters, quotes and line breaks."""
    return exports.data_records(
        exports.parse_records_from_lines(read_table(spark, sf_dir, "export_lines"))
    )


def size_part_manifest(
    spark: SparkSession, sf_dir: str, part_bytes: int = 65_536
) -> DataFrame:
    """List the record and byte counts of each part when every export is split greedily by size."""
    return exports.plan_parts_by_size(
        exports.parse_records_from_lines(read_table(spark, sf_dir, "export_lines")),
        part_bytes,
    )


def export_damage_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile data corruption in each export before it is prepared and loaded."""
    return exports.profile_corruption(read_table(spark, sf_dir, "export_lines"))


def export_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Guess each export's encoding to find files that would lose characters if decoded as UTF-8."""
    return exports.guess_encodings(read_table(spark, sf_dir, "export_lines"))


def export_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the export records that a full refresh would reject, without accessing any database."""
    records = exports.parse_records_from_lines(
        read_table(spark, sf_dir, "export_lines")
    )
    return exports.find_rejected_records(records, RECORD_SCHEMA)


def csv_folder_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read each dataset's CSV files as one untyped table, with trimmed fields, parsed null tokens and row lineage."""
    return with_fields(data_lines(_read_dataset_lines(spark, sf_dir)))


def infer_types_sampled(
    spark: SparkSession, sf_dir: str, sample_rows: int = inference.SAMPLE_ROWS
) -> DataFrame:
    """Infer each dataset's schema quickly from the first rows of its first file."""
    profile = inference.profile_sampled_types(
        _read_dataset_lines(spark, sf_dir), sample_rows
    )
    sampled_rows = (F.col("null_count") + F.col("value_count")).cast("int")
    return profile.withColumn("sampled_rows", sampled_rows).drop(
        *inference.COUNT_COLUMNS
    )


def infer_types_full(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each dataset's column types from all rows, so atypical values outside the sample aren't lost on load."""
    return inference.profile_full_types(_read_dataset_lines(spark, sf_dir))


def load_rejects(
    spark: SparkSession, sf_dir: str, table: str | None = None
) -> DataFrame:
    """Overwrite a quarantine table with every line that the records load rejects, its source and the reason."""
    validated = validate_lines(
        data_lines(_read_dataset_lines(spark, sf_dir, RECORDS_DATASET)), RECORD_SCHEMA
    )
    return replace_table(
        get_rejected_lines(validated, "file_name", "line_no"),
        table or scratch_table(spark, "quarantine"),
    )


def load_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the outcome of the records load for each file: rows read, rows loaded and the first error."""
    return audits.audit_file_loads(
        read_table(spark, sf_dir, "upload_lines"), RECORDS_DATASET, RECORD_SCHEMA
    )


def header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each file's header with its dataset's to detect drift that would misalign a positional load."""
    return audits.compare_headers(_read_dataset_lines(spark, sf_dir))


def repeated_uploads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find files that were re-uploaded under another name and would be loaded twice."""
    return audits.find_duplicate_files(_read_dataset_lines(spark, sf_dir))


def _read_dataset_lines(
    spark: SparkSession, sf_dir: str, dataset: str | None = None
) -> DataFrame:
    return dataset_lines(read_table(spark, sf_dir, "upload_lines"), dataset)
