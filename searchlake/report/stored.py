"""Incremental updates to a stored report, using merge-on-read.

A merge only appends its batch as a delta, and readers take the per-key maxima in partitions that have deltas. This
keeps a few late-arriving rows cheap, however many weeks they span. Compaction can merge the deltas into the base
rows later. Every job is idempotent from a reader's perspective.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.functions.aggregates import sum_columns
from searchlake.functions.values import parse_strict_date, week_start
from searchlake.operators.bundles import bundle_columns, text_columns, unbundle_columns
from searchlake.operators.joins import shuffle_bucket, lookup_join, split_by_keys
from searchlake.report.build import (
    GROUP_KEY,
    REPORT_COLUMNS,
    REPORT_KEY,
    REPORT_MAXIMA,
    REPORT_SCHEMA,
    build_report,
    aggregate_by_report_key,
    build_report_input,
)
from searchlake.report.slices import TRANSLATED_COLUMN
from searchlake.sources.partitioned import DEFAULT_FILE_BYTES, PartitionedTable
from searchlake.sources.storage import read_json_file, write_note
from searchlake.translation.lookup import QUERY_KEY, get_best_translations
from searchlake.workspace import materialize, scratch_scope

# A base row has a `merge_action`; an uncompacted delta row has a `delta` ID instead. `run` is the number of rebuilds
# that had started when the row was written.
STORED_SCHEMA = (
    f"{REPORT_SCHEMA}, merge_action string, delta string, folded_rows bigint, run int"
)
STORED_COLUMNS = [*REPORT_COLUMNS, "merge_action", "delta", "folded_rows", "run"]
# Invalid date labels have unbounded cardinality, so they are hashed into a few shared partitions.
UNDATED = "undated"
UNDATED_PARTITIONS = {"week": 1, "day": 16}


class StoredReport:
    """A report stored in `folder`, partitioned by `week` or by `day`.

    In addition to the report columns, each row has a `merge_action`: `unchanged` when built, and `inserted` or
    `updated` once a merge has added or changed it. `folded_rows` counts the stored rows merged into it.
    """

    def __init__(self, spark: SparkSession, folder: str, per: str = "week"):
        if per not in UNDATED_PARTITIONS:
            raise ValueError(f"a report is stored per week or per day, not per {per}")
        day = parse_strict_date(F.col("local_date"))
        undated_partition = F.concat_ws(
            "-",
            F.lit(UNDATED),
            F.pmod(F.xxhash64("local_date"), UNDATED_PARTITIONS[per]),
        )
        partition = F.coalesce(
            (day if per == "day" else week_start(day)).cast("string"), undated_partition
        )
        self.table = PartitionedTable(spark, folder, STORED_SCHEMA, per, partition)
        self._note = f"{self.table.folder}/versions.json"

    def read(self) -> DataFrame:
        return self._current(self.table.partitions()).select(*REPORT_COLUMNS)

    def read_with_actions(self) -> DataFrame:
        return self._current(self.table.partitions()).select(
            *REPORT_COLUMNS, "merge_action"
        )

    def read_as_stored(self) -> DataFrame:
        """Read the rows as stored, with `folded_rows`. Keys are only guaranteed to be unique after `compact`."""
        return self.table.read().select(*REPORT_COLUMNS, "folded_rows")

    def replace(self, report: DataFrame) -> None:
        self.table.replace_all(_to_stored_schema(report, "unchanged", run=0))
        write_note(self._note, None)

    def merge(self, new_report: DataFrame) -> None:
        """Upsert a report built from newly arrived rows. Existing keys keep the maximum of each metric.

        `new_report` may contain several batches, identified by a `batch` column. Each becomes a separate delta.
        """
        with scratch_scope():
            incoming_df = materialize(new_report)
            self._append_deltas(incoming_df, incoming_df.select("local_date"))

    def merge_records(
        self,
        records: DataFrame,
        countries: DataFrame,
        translations: DataFrame | None = None,
        batch: Column | None = None,
        *,
        known: DataFrame | None = None,
    ) -> None:
        """Build a report from `records` and merge it without materializing it. `records` must be deterministic."""
        with scratch_scope():
            report = build_report(
                records, countries, translations, batch=batch, known=known
            )
            self._append_deltas(report, _distinct_date_labels(records, countries))

    def rebuild_dates(
        self,
        new_records: DataFrame,
        all_records: DataFrame,
        countries: DataFrame,
        translations: DataFrame,
    ) -> DataFrame:
        """Rebuild, from `all_records`, each date on which `new_records` has a row with a known country.

        The report must be partitioned by day. Partitions for valid dates are overwritten. Rows with invalid date
        labels are appended under a new run number, superseding their earlier versions. Files for other dates are
        not modified. Returns the rebuilt `local_date` labels.
        """
        if self.table.partition_name != "day":
            raise ValueError(
                "only a report that is stored per day can rebuild single dates"
            )
        date_labels = materialize(_distinct_date_labels(new_records, countries))
        affected_partitions = set(self.table.partitions_of(date_labels))
        undated_partitions = {
            name for name in affected_partitions if name.startswith(UNDATED)
        }
        versions = self._versions()
        run = versions["run"] + 1

        def rebuild_rows(records: DataFrame) -> DataFrame:
            return _to_stored_schema(
                build_report(records, countries, translations), "unchanged", run
            )

        run_partitions = sorted({*versions["with_runs"], *undated_partitions})
        self._update(
            run=run, unfinished=[*versions["unfinished"], run], with_runs=run_partitions
        )
        with scratch_scope():
            # The list of valid dates is bounded, and an IN filter is pushed down to the scan.
            if dates := sorted(affected_partitions - undated_partitions):
                self.table.replace_partitions(
                    rebuild_rows(all_records.filter(F.col("local_date").isin(dates)))
                )
            if undated_partitions:
                undated_df = all_records.filter(
                    parse_strict_date(F.col("local_date")).isNull()
                )
                self.table.append(
                    rebuild_rows(
                        materialize(_join_on_date_label(undated_df, date_labels))
                    )
                )
        self._update(unfinished=versions["unfinished"])
        return date_labels

    def retranslate(self, translations: DataFrame) -> DataFrame:
        """Update stored rows with the best translation from the log, and return the rows that changed.

        `translations` must contain the full history for each of its texts, since the maximum is selected rather than
        the latest. The result has the REPORT_KEY columns, `old_translated` and `new_translated`.
        """
        updates = materialize(
            self._unapplied(materialize(get_best_translations(translations)))
        )
        matched_df, _ = split_by_keys(self.read(), updates, QUERY_KEY)
        changes = lookup_join(matched_df, updates, QUERY_KEY).filter(
            F.col("translated") != F.col(TRANSLATED_COLUMN)
        )
        diff_columns = [
            F.col(TRANSLATED_COLUMN).alias("old_translated"),
            F.col("translated").alias("new_translated"),
        ]
        changes = materialize(changes.select(*REPORT_KEY, *diff_columns))

        if stale_partitions := set(self.table.partitions_of(changes)):
            matched_df, unmatched_df = split_by_keys(
                _reset_run_numbers(self._current(stale_partitions)), updates, QUERY_KEY
            )
            updated_df = lookup_join(matched_df, updates, QUERY_KEY, "left")
            updated_df = updated_df.withColumn(
                TRANSLATED_COLUMN, F.coalesce("translated", TRANSLATED_COLUMN)
            ).select(*STORED_COLUMNS)
            versions = self._versions()
            # Resolving deltas or runs may shuffle the rows, which then need repartitioning before the write.
            if stale_partitions & {*versions["with_deltas"], *versions["with_runs"]}:
                self.table.rewrite_partitions(unmatched_df.unionByName(updated_df))
            else:
                self.table.patch_partitions(unmatched_df, updated_df)
            self._note_settled(stale_partitions)
        return changes

    def compact(self, file_bytes: int = DEFAULT_FILE_BYTES) -> None:
        """Compact to one row per key, in files of about `file_bytes`. Partitions already compacted are skipped."""
        versions = self._versions()
        pending_partitions = {
            *versions["with_deltas"],
            *versions["with_runs"],
            *self.table.fragmented(file_bytes),
        }
        # Only large partitions need an extra pass to count their keys, so the others are compacted separately.
        large_partitions = self.table.larger_than(file_bytes, pending_partitions)
        for partitions in filter(
            None, (pending_partitions - large_partitions, large_partitions)
        ):
            visible_df = self._visible(partitions, versions)
            self.table.fold_partitions(
                partitions,
                visible_df,
                GROUP_KEY,
                lambda df, file_keys: _reset_run_numbers(_merge_deltas(df, file_keys)),
                file_bytes,
            )
            self._note_settled(partitions)

    def date_totals(self) -> DataFrame:
        """Return a snapshot of the current totals per date, as (local_date, rows, searchs)."""
        return materialize(
            self.read()
            .groupBy("local_date")
            .agg(F.count("*").alias("rows"), *sum_columns("searchs"))
        )

    def _append_deltas(self, report: DataFrame, date_labels: DataFrame) -> None:
        """Append `report` as deltas. `date_labels` lists its dates and is read only if a partition has no deltas."""
        versions = self._versions()
        merge_count = versions["merges"] + 1
        delta_id = F.concat_ws(
            "/", F.lit(merge_count), *({"batch"} & set(report.columns))
        )
        if clean_partitions := self.table.partitions() - set(versions["with_deltas"]):
            clean_partitions -= set(self.table.partitions_of(date_labels))
        # Update the partition metadata first, so that readers never mistake a delta for a base row.
        self._update(merges=merge_count, spared=sorted(clean_partitions))
        self.table.append(_to_stored_schema(report, None, versions["run"], delta_id))
        self._update(with_deltas=sorted(self.table.partitions() - clean_partitions))

    def _current(self, partitions: set[str]) -> DataFrame:
        """Return one row per key in `partitions`. Base rows without a matching delta are not shuffled."""
        versions = self._versions()
        delta_partitions = partitions & set(versions["with_deltas"])
        clean_df = self._visible(partitions - delta_partitions, versions)
        if not delta_partitions:
            return clean_df
        df = self._visible(delta_partitions, versions)
        is_base = F.col("merge_action").isNotNull()
        if self.table.read(delta_partitions).filter(is_base).isEmpty():
            return clean_df.unionByName(_merge_by_key(df))
        matched_df, unmatched_df = split_by_keys(
            df.filter(is_base), df.filter(~is_base), GROUP_KEY
        )
        return clean_df.unionByName(unmatched_df).unionByName(
            _merge_by_key(matched_df.unionByName(df.filter(~is_base)))
        )

    def _visible(self, partitions: set[str], versions: dict) -> DataFrame:
        """Read stored rows, excluding those superseded by a later run or written by an unfinished run."""
        run_partitions = partitions & set(versions["with_runs"])
        if not run_partitions:
            return self.table.read(partitions)
        is_base = F.col("merge_action").isNotNull()
        df = self.table.read(run_partitions).filter(
            ~(is_base & F.col("run").isin(versions["unfinished"]))
        )
        latest_runs = df.groupBy("local_date").agg(
            F.max(F.when(is_base, F.col("run")).otherwise(0)).alias("latest")
        )
        current_df = (
            _join_on_date_label(df, latest_runs)
            .filter(F.col("run") >= F.col("latest"))
            .drop("latest")
        )
        return self.table.read(partitions - run_partitions).unionByName(current_df)

    def _unapplied(self, translations: DataFrame) -> DataFrame:
        """Return the translations that differ from at least one stored row with the same query key."""
        stored_df, _ = split_by_keys(
            self.read().select(*QUERY_KEY, TRANSLATED_COLUMN), translations, QUERY_KEY
        )
        joined_df = stored_df.distinct().join(translations.hint("merge"), QUERY_KEY)
        return (
            joined_df.filter(~F.col("translated").eqNullSafe(F.col(TRANSLATED_COLUMN)))
            .drop(TRANSLATED_COLUMN)
            .distinct()
        )

    def _note_settled(self, partitions: Iterable[str]) -> None:
        versions = self._versions()
        self._update(
            **{
                key: sorted(set(versions[key]) - set(partitions))
                for key in ("with_deltas", "with_runs")
            }
        )

    def _versions(self) -> dict:
        """Read the metadata: `merges` count, latest `run`, `unfinished` runs, `with_deltas`/`with_runs` partitions."""
        versions = read_json_file(self._note) or {
            "merges": 0,
            "run": 0,
            "unfinished": [],
            "with_deltas": [],
            "with_runs": [],
        }
        # An in-progress or interrupted merge may have written deltas to any partition not listed in `spared`.
        if "spared" in versions:
            versions["with_deltas"] = sorted(
                self.table.partitions() - set(versions.pop("spared"))
            )
        return versions

    def _update(self, **changes: object) -> None:
        write_note(self._note, self._versions() | changes)


def _to_stored_schema(
    report: DataFrame, action: str | None, run: int, delta_id: Column | None = None
) -> DataFrame:
    metadata_columns = [
        F.lit(action).cast("string"),
        F.lit(delta_id).cast("string"),
        F.lit(1).cast("bigint"),
        F.lit(run),
    ]
    return report.select(*REPORT_COLUMNS, *metadata_columns).toDF(*STORED_COLUMNS)


def _reset_run_numbers(df: DataFrame) -> DataFrame:
    """Reset `run` to 0, since rows that overwrite their partitions have no older versions to supersede."""
    return df.withColumn("run", F.lit(0))


def _merge_by_key(df: DataFrame) -> DataFrame:
    """Merge to one row per key. Keys have few rows each, so this skips the map-side sort and aggregation."""
    string_columns = text_columns(df)
    bucketed_df = df.withColumn("lane", shuffle_bucket(df, F.xxhash64(*GROUP_KEY)))
    return _merge_deltas(
        unbundle_columns(
            bundle_columns(bucketed_df, string_columns).repartition("lane"),
            string_columns,
        ),
        ["lane"],
    ).drop("lane")


def _merge_deltas(df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Merge each key's deltas with its base row, if any. See `aggregate_by_report_key` for `within`."""
    base_row = F.when(
        F.col("merge_action").isNotNull(),
        F.struct("merge_action", TRANSLATED_COLUMN, *REPORT_MAXIMA),
    )
    maxima = [
        F.max(name).alias(name) for name in (*REPORT_MAXIMA, TRANSLATED_COLUMN, "run")
    ]
    row_count = F.sum("folded_rows").alias("folded_rows")
    aggregated_df = aggregate_by_report_key(
        df, *maxima, F.max(base_row).alias("built"), row_count, within=within
    )
    is_new = F.col("built").isNull()
    is_unchanged = F.struct(*[f"built.{name}" for name in REPORT_MAXIMA]) == F.struct(
        *REPORT_MAXIMA
    )
    action = (
        F.when(is_new, "inserted")
        .when(is_unchanged, F.col("built.merge_action"))
        .otherwise("updated")
    )
    translation = F.when(is_new, F.col(TRANSLATED_COLUMN)).otherwise(
        F.col(f"built.{TRANSLATED_COLUMN}")
    )
    merged_columns = {
        "merge_action": action,
        TRANSLATED_COLUMN: translation,
        "delta": F.lit(None).cast("string"),
    }
    return aggregated_df.withColumns(merged_columns).select(*STORED_COLUMNS, *within)


def _distinct_date_labels(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the distinct `local_date` values that a report built from `records` would contain."""
    return build_report_input(records, countries).select("local_date").distinct()


def _join_on_date_label(df: DataFrame, date_labels: DataFrame) -> DataFrame:
    """Join `df` to a lookup with one row per `local_date`. Wrapping the key in a struct makes the join null-safe."""
    join_key = F.struct("local_date")
    lookup_df = date_labels.withColumn("label", join_key).drop("local_date")
    return lookup_join(df.withColumn("label", join_key), lookup_df, ["label"]).drop(
        "label"
    )
