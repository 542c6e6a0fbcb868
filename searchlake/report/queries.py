"""Report jobs over the tables in `sf_dir`. Output goes to the shared scratch folder unless the caller specifies it.

The three jobs that update a stored report replay history: they store a snapshot as of `cutoff`, and then apply
everything that has arrived since.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.values import is_at_or_after, week_start
from searchlake.ingest.typed_rows import validate_lines, get_valid_rows
from searchlake.ingest.uploads import data_lines, dataset_lines
from searchlake.operators.joins import null_safe_join
from searchlake.report import audits
from searchlake.report.build import (
    REPORT_TABLE,
    base_rows,
    build_report,
    publish_report,
)
from searchlake.report.export import export_report
from searchlake.report.stored import StoredReport
from searchlake.sources.catalog import scratch_table
from searchlake.sources.partitioned import DEFAULT_FILE_BYTES
from searchlake.sources.tables import COUNTRY_SCHEMA, read_table, read_tables
from searchlake.translation.model import Model, tagging_model
from searchlake.workspace import make_scratch_path

DEFAULT_CUTOFF = "2024-06-01 00:00:00"
LOG = ("search_records", "countries")


def search_base_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich every log row with its country code, device, system, language and query type, without aggregating."""
    return base_rows(*read_tables(spark, sf_dir, *LOG))


def search_report(
    spark: SparkSession, sf_dir: str, table: str | None = None
) -> DataFrame:
    """Publish the deduplicated search report, using translations from the translation log."""
    records, countries, translations = read_tables(spark, sf_dir, *LOG, "translations")
    return publish_report(
        records, countries, table or scratch_table(spark, REPORT_TABLE), translations
    )


def search_report_model(
    spark: SparkSession,
    sf_dir: str,
    model: Model = tagging_model,
    table: str | None = None,
) -> DataFrame:
    """Publish the report, using `model` to translate each distinct (language, text) pair once."""
    return publish_report(
        *read_tables(spark, sf_dir, *LOG),
        table or scratch_table(spark, REPORT_TABLE),
        model=model
    )


def search_report_preview(
    spark: SparkSession, sf_dir: str, row_limit: int = 50
) -> DataFrame:
    """Preview the report on up to `row_limit` joined rows, without the cost of a full run."""
    return build_report(
        *read_tables(spark, sf_dir, *LOG, "translations"), row_limit=row_limit
    )


def report_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily row and search counts across the log, the join output and the report."""
    return audits.reconcile(*read_tables(spark, sf_dir, *LOG))


def report_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List report rows aggregated from conflicting log rows, where taking the maximum discards other counts."""
    return audits.find_collisions(*read_tables(spark, sf_dir, *LOG))


def report_lookup_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show how the report would change if the uploaded `countries/countries.csv` replaced the current lookup."""
    uploaded_df = dataset_lines(read_table(spark, sf_dir, "upload_lines"), "countries")
    lines = data_lines(uploaded_df.filter(F.col("file_name") == "countries.csv"))
    return audits.compare_lookups(
        *read_tables(spark, sf_dir, *LOG),
        get_valid_rows(validate_lines(lines, COUNTRY_SCHEMA))
    )


def report_export_csv(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Write the report as size-bounded CSV files in date order, and return their lines."""
    return export_report(
        translated_report(spark, sf_dir),
        output or make_scratch_path(spark, "export"),
        part_bytes,
    )


def report_incremental_merge(
    spark: SparkSession,
    sf_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Merge the log rows received since `cutoff` into the stored report, and return each row with its merge action."""
    records, countries, translations = read_tables(spark, sf_dir, *LOG, "translations")
    is_new = is_at_or_after(F.col("received_at"), cutoff)
    stored_report = StoredReport(spark, output or make_scratch_path(spark, "report"))
    stored_report.replace(
        build_report(records.filter(~is_new), countries, translations)
    )
    stored_report.merge_records(records.filter(is_new), countries, translations)
    return stored_report.read_with_actions()


def report_replace_days(
    spark: SparkSession,
    sf_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Rebuild only the days affected by rows received since `cutoff`, and return daily totals before and after."""
    records, countries, translations = read_tables(spark, sf_dir, *LOG, "translations")
    is_new = is_at_or_after(F.col("received_at"), cutoff)
    stored_report = StoredReport(
        spark, output or make_scratch_path(spark, "report"), per="day"
    )
    stored_report.replace(
        build_report(records.filter(~is_new), countries, translations)
    )
    totals_before = stored_report.date_totals().toDF(
        "local_date", "rows_before", "searchs_before"
    )
    rebuilt_dates = stored_report.rebuild_dates(
        records.filter(is_new), records, countries, translations
    )
    totals_after = stored_report.date_totals().toDF(
        "local_date", "rows_after", "searchs_after"
    )
    totals = null_safe_join(totals_after, totals_before, ["local_date"], "left").fillna(
        0
    )
    totals = null_safe_join(
        totals,
        rebuilt_dates.withColumn("replaced", F.lit(True)),
        ["local_date"],
        "left",
    ).fillna(False)
    return totals.select(
        "local_date",
        "replaced",
        "rows_before",
        "rows_after",
        "searchs_before",
        "searchs_after",
    )


def report_compaction(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> DataFrame:
    """Store one report delta per arrival week, then compact the deltas into a few files with one row per key."""
    stored_report = StoredReport(spark, output or make_scratch_path(spark, "report"))
    arrival_week = week_start(F.col("received_at").cast("date"))
    stored_report.merge_records(
        *read_tables(spark, sf_dir, *LOG, "translations"), batch=arrival_week
    )
    stored_report.compact(file_bytes)
    return stored_report.read_as_stored()


def report_translation_backfill(
    spark: SparkSession,
    sf_dir: str,
    cutoff: str = DEFAULT_CUTOFF,
    output: str | None = None,
) -> DataFrame:
    """Backfill the stored report with the translations made since `cutoff`, and return the rows that changed."""
    records, countries, translations = read_tables(spark, sf_dir, *LOG, "translations")
    is_new = is_at_or_after(F.col("translated_at"), cutoff)
    stored_report = StoredReport(spark, output or make_scratch_path(spark, "report"))
    stored_report.replace(
        build_report(records, countries, translations.filter(~is_new))
    )
    return stored_report.retranslate(translations)


def translated_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the report without storing it, so that downstream jobs benefit from column pruning."""
    return build_report(*read_tables(spark, sf_dir, *LOG, "translations"))


def untranslated_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the report without storing or translating it, for jobs that don't use translations."""
    return build_report(*read_tables(spark, sf_dir, *LOG))
