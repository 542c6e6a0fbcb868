"""Build the search report: queries by day, country, device, OS, section and language, translated into Spanish.

The search log contains duplicate and restated rows, so counts are aggregated with max rather than sum. Query type and
translation depend only on the grouping key, so they are derived after aggregation, and the model translates each
distinct text only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.search import (
    TEXT,
    device_kind,
    device_system,
    is_supported,
    is_translatable,
    language_of,
    query_type,
)
from searchlake.operators.joins import (
    max_per_group,
    lookup_join,
    max_per_group_with_lookup,
)
from searchlake.sources.catalog import replace_table
from searchlake.translation.cache import TranslationCache
from searchlake.translation.lookup import (
    QUERY_KEY,
    get_best_translations,
    filter_untranslated,
)
from searchlake.translation.model import Model, translate_with_model
from searchlake.workspace import materialize, scratch_scope

REPORT_TABLE = "final_table"
REPORT_SCHEMA = (
    "local_date string, country_iso string, country_name string, device string, so string, universo string, "
    "language string, query_type string, search_query string, search_query_translated string, "
    "searchs bigint, sessions bigint"
)
REPORT_COLUMNS = [column.split()[0] for column in REPORT_SCHEMA.split(",")]
# `so` is the operating system and `universo` the site section.
REPORT_KEY = [
    "local_date",
    "country_iso",
    "device",
    "so",
    "universo",
    "language",
    "query_type",
    "search_query",
]
# `query_type` is derived from `search_query`, so it can be omitted from the grouping key.
GROUP_KEY = [column for column in REPORT_KEY if column != "query_type"]
REPORT_MAXIMA = ["country_name", "searchs", "sessions"]
BASE_COLUMNS = [
    *REPORT_KEY[:2],
    "country",
    *REPORT_KEY[2:],
    "language_ok",
    "searchs",
    "sessions",
]


def enrich_records(records: DataFrame) -> DataFrame:
    """Derive the report's `device`, `so`, `universo`, `language` and `query_type` columns for each search log row."""
    return records.withColumns(
        {
            "device": device_kind(F.col("device")),
            "so": device_system(F.col("device")),
            "universo": F.col("section"),
            "language": language_of(F.col("language")),
            "query_type": query_type(F.col("search_query")),
        }
    )


def base_rows(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Return enriched search log rows with their country code and `language_ok` (the language, if translatable).

    Rows with an unmatched country are dropped, and duplicate names in the lookup fan out their matching rows.
    """
    rows = enrich_records(
        lookup_join(records, countries.select("country", "country_iso"), ["country"])
    )
    translatable_language = F.when(
        (F.col("query_type") == TEXT) & is_supported(F.col("language")),
        F.col("language"),
    )
    return rows.withColumn("language_ok", translatable_language).select(*BASE_COLUMNS)


def build_report_input(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Run `base_rows` with a deduplicated country lookup. Dropping exact duplicates doesn't affect the maxima."""
    return base_rows(records, countries.select("country", "country_iso").distinct())


def aggregate_by_report_key(
    rows: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate base rows to one row per REPORT_KEY, avoiding a shuffle if they are already partitioned by `within`."""
    # A max over strings forces a sort-based aggregation. Sorting by the key hash first avoids most string comparisons.
    grouped = rows.groupBy(
        *within, F.xxhash64(*GROUP_KEY).alias("key_hash"), *GROUP_KEY
    ).agg(*aggregates)
    with_query_type = grouped.withColumn(
        "query_type", query_type(F.col("search_query"))
    )
    return with_query_type.select(
        *REPORT_KEY, *grouped.drop("key_hash", *GROUP_KEY).columns
    )


def build_report(
    records: DataFrame,
    countries: DataFrame,
    translations: DataFrame | None = None,
    model: Model | None = None,
    row_limit: int | None = None,
    *,
    cache: TranslationCache | None = None,
    batch: Column | None = None,
    known: DataFrame | None = None,
) -> DataFrame:
    """Build the search report with the columns in REPORT_COLUMNS.

    Translations come from the `translations` log, then `cache`, then `model`, falling back to the original text.
    Model results and failures are added to the cache. `row_limit` builds a cheap preview from at most that many
    joined rows, counted per group in a `base_rows` column. If `row_limit` is None, `batch` can split the records:
    each of its values is aggregated separately and identified in a `batch` column.

    To reuse a translation log across reports, persist the result of `get_best_translations` and pass it as `known`
    instead of passing `translations`.
    """
    if row_limit is None:
        translation_lookup = _resolve_translations(
            build_report_input(records, countries), translations, known, model, cache
        )
        report = aggregate_with_translations(
            records, countries, translation_lookup, batch
        )
    else:
        rows = materialize(base_rows(records, countries).limit(row_limit))
        max_exprs = [F.max(name).alias(name) for name in ("searchs", "sessions")]
        report = aggregate_by_report_key(
            rows,
            F.max("country").alias("country_name"),
            *max_exprs,
            F.count("*").alias("base_rows"),
        )
        if translations is not None:
            translations = lookup_join(
                translations,
                rows.select("search_query").toDF("text"),
                ["text"],
                "left_semi",
            )
        translation_lookup = _resolve_translations(
            rows, translations, known, model, cache
        )
        if translation_lookup is not None:
            report = lookup_join(
                report,
                translation_lookup,
                QUERY_KEY,
                "left",
                key_source=rows,
                spread_by=REPORT_KEY,
            )

    extra_cols = report.drop(*REPORT_COLUMNS, "translated").columns
    translated = (
        F.col("search_query")
        if translation_lookup is None
        else F.coalesce("translated", "search_query")
    )
    return report.withColumn("search_query_translated", translated).select(
        *REPORT_COLUMNS, *extra_cols
    )


def publish_report(
    records: DataFrame,
    countries: DataFrame,
    table: str,
    translations: DataFrame | None = None,
    model: Model | None = None,
    row_limit: int | None = None,
    *,
    cache: TranslationCache | None = None,
) -> DataFrame:
    """Build the report, overwrite `table` (or `<table>_preview` if `row_limit` is set) and read it back."""
    with scratch_scope():
        report = build_report(
            records, countries, translations, model, row_limit, cache=cache
        )
        return replace_table(report, published_table_name(table, row_limit))


def published_table_name(table: str, row_limit: int | None) -> str:
    return table if row_limit is None else f"{table}_preview"


def texts_to_translate(rows: DataFrame) -> DataFrame:
    """Return the distinct translatable (language, search_query) pairs in base rows or report rows."""
    return (
        rows.select(*QUERY_KEY)
        .filter(is_translatable(F.col("language"), F.col("search_query")))
        .distinct()
    )


def aggregate_with_translations(
    records: DataFrame,
    countries: DataFrame,
    translation_lookup: DataFrame | None,
    batch: Column | None = None,
) -> DataFrame:
    """Compute REPORT_MAXIMA per REPORT_KEY and `batch`, joining `translation_lookup` on QUERY_KEY if provided.

    Country names are replaced by their rank in the country lookup during aggregation, since a max over strings would
    force Spark to sort the entire search log.
    """
    rank = F.row_number().over(Window.partitionBy("country_iso").orderBy("country"))
    ranked_countries = (
        countries.select("country", "country_iso")
        .distinct()
        .withColumn("name_rank", rank)
    )
    value_cols = ["name_rank", "searchs", "sessions"]
    batch_keys = [] if batch is None else [batch.alias("batch")]
    rows = enrich_records(lookup_join(records, ranked_countries, ["country"])).select(
        *GROUP_KEY, *batch_keys, *value_cols
    )
    if translation_lookup is None:
        grouped = max_per_group(rows, value_cols)
    else:
        market_cols = ["country_iso", "device", "so", "universo"]
        grouped = max_per_group_with_lookup(
            rows,
            value_cols,
            translation_lookup,
            ["search_query", "language"],
            bundled=market_cols,
        )
    # concat_ws skips nulls, so rows with a null country code still get a matching join key.
    name_key = F.concat_ws(":", "name_rank", "country_iso").alias("name_key")
    name_lookup = ranked_countries.select(
        name_key, F.col("country").alias("country_name")
    )
    with_country_name = lookup_join(
        grouped.select("*", name_key),
        name_lookup,
        ["name_key"],
        "left",
        spread_by=GROUP_KEY,
    )
    return with_country_name.drop("name_key", "name_rank").withColumn(
        "query_type", query_type(F.col("search_query"))
    )


def _resolve_translations(
    rows: DataFrame,
    translations: DataFrame | None,
    known: DataFrame | None,
    model: Model | None,
    cache: TranslationCache | None,
) -> DataFrame | None:
    known = known if translations is None else get_best_translations(translations)
    if model is None and cache is None:
        return known

    def exclude_known(texts: DataFrame) -> DataFrame:
        return texts if known is None else filter_untranslated(texts, known)

    if cache is None:
        fallback_translations = translate_with_model(
            exclude_known(texts_to_translate(rows)), model
        )
    else:
        if model is not None:
            cache.fill(exclude_known(texts_to_translate(rows)), model)
        fallback_translations = exclude_known(cache.read().drop("origin"))
    return (
        fallback_translations
        if known is None
        else known.unionByName(fallback_translations)
    )
