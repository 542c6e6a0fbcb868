"""Column expressions that derive device, language and query attributes from search-log rows."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchlake.functions.values import to_decimal

# The source languages that the translator supports, and the report's target language.
SUPPORTED_LANGUAGES = (
    "zh",
    "nl",
    "en",
    "fr",
    "de",
    "hi",
    "it",
    "ja",
    "ko",
    "pl",
    "pt",
    "ru",
    "es",
    "sv",
)
REPORT_LANGUAGE = "es"

# Values of query_type: an item-code search or a free-text search.
ITEM_CODE = "REFERENCE"
TEXT = "TEXT"


def device_kind(device: Column) -> Column:
    """`mobile` for `mobile-ios-17`."""
    return F.substring_index(device, "-", 1)


def device_system(device: Column) -> Column:
    """`ios` for `mobile-ios-17`; empty if there is no dash."""
    return F.substring_index(
        F.substring_index(F.concat(device, F.lit("-")), "-", 2), "-", -1
    )


def language_of(locale: Column) -> Column:
    """Extract the lowercase language code, e.g. `en` from ` EN _US`. Split only on `_` and trim only spaces."""
    return F.lower(_extract_raw_language(locale))


def has_language_code(locale: Column) -> Column:
    """Check whether the locale's language is two ASCII letters; false for null."""
    return F.coalesce(
        _extract_raw_language(locale).rlike(r"\A[A-Za-z]{2}\z"), F.lit(False)
    )


def _extract_raw_language(locale: Column) -> Column:
    return F.trim(F.substring_index(locale, "_", 1))


def is_item_code(query: Column) -> Column:
    """Check whether the query is a number with at most 38 integer digits; false for null."""
    return to_decimal(query).isNotNull()


def query_type(query: Column) -> Column:
    """Classify numeric queries as ITEM_CODE and all others, including null, as TEXT."""
    return F.when(is_item_code(query), ITEM_CODE).otherwise(TEXT)


def is_supported(
    language: Column, languages: Sequence[str] = SUPPORTED_LANGUAGES
) -> Column:
    """Check whether the translator supports this source language; false for null."""
    return language.isNotNull() & language.isin(*languages)


def is_translatable(
    language: Column, query: Column, languages: Sequence[str] = SUPPORTED_LANGUAGES
) -> Column:
    """Check whether a query is eligible for translation: non-null, not an item code, and in a supported language."""
    return is_supported(language, languages) & query.isNotNull() & ~is_item_code(query)


def has_no_digits(query: Column) -> Column:
    """Check whether the query has no ASCII digits. Sizes and codes can differ by one digit without being typos."""
    return ~query.rlike("[0-9]")


def words(text: Column) -> Column:
    """Split text on spaces and drop empty tokens."""
    return F.array_remove(F.split(text, " "), "")
