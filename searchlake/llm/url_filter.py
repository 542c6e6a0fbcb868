"""Allow or block pages using host and path rules and a blocklist of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.llm.bloom_cascade import CASCADE_BYTES, with_matched_keys
from searchlake.llm.tables import lower_ascii, sanitize_text

URL_PARTS = r"://([^/?#]*)([^?#]*)"
ALLOW, BLOCK, LISTED = "allow", "block", "listed"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    cascade_bytes: int = CASCADE_BYTES,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, listed) for each (page_id, url) row.

    `rules` has (host, path, verdict) and `blocklist` has (host, path). An entry matches its host and all subdomains
    if its path, which may be null or empty, is a prefix of the URL's path. `rule` and `listed` are the longest
    matching entries, with host and path concatenated. The rule determines the verdict, and block wins ties. If no
    rule matches, blocklisted URLs are blocked and all others are allowed. Entries without a host and rules with a
    verdict other than allow or block are ignored.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lowercased, and the path from there up to
    `?` or `#`. A URL that is null or has no `://` has neither and is allowed. Every row is classified, including
    duplicates, and any input may be empty. Extra columns are ignored.

    Each URL is expanded into candidate lookup keys. A Bloom filter cascade built over all candidates gives an exact
    membership test, so pages are never shuffled and host skew adds no cost.
    """
    valid_rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.col("verdict").alias("kind"), "host", "path"
    )
    entries = valid_rules.union(blocklist.select(F.lit(LISTED), "host", "path")).filter(
        F.col("host") != ""
    )
    path = F.regexp_replace(sanitize_text("path"), "^(?=[^/])", "/")
    entries = entries.select(
        "kind", lower_ascii(F.col("host")).alias("host"), path.alias("path")
    )
    urls = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(sanitize_text("url"), URL_PARTS, 1)).alias("host"),
        F.regexp_extract(sanitize_text("url"), URL_PARTS, 2).alias("path"),
    )
    entry_keys = entries.select(
        _lookup_key(F.col("kind"), F.col("host"), F.col("path")).alias("key")
    )
    probed = with_matched_keys(
        urls.withColumn("keys", _candidate_keys(entries)), entry_keys, cascade_bytes
    )
    matches = probed.select(*urls.columns, F.transform("hits", _entry).alias("entries"))
    rule = F.array_max(F.filter("entries", lambda entry: entry["kind"] != LISTED))
    blocklist_entry = F.array_max(
        F.filter("entries", lambda entry: entry["kind"] == LISTED)
    )
    verdict = F.coalesce(
        rule["kind"], F.when(blocklist_entry.isNull(), ALLOW).otherwise(BLOCK)
    )
    return matches.select(
        *urls.columns,
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        blocklist_entry["name"].alias("listed")
    )


def _lookup_key(kind: Column, host: Column, path: Column) -> Column:
    return F.concat(kind, F.lit(" "), host, path)


def _entry(key: Column) -> Column:
    """Parse a lookup key into a struct that sorts by entry precedence."""
    parts = F.split(key, " ", 2)
    return F.struct(
        F.length(parts[1]).alias("length"),
        parts[0].alias("kind"),
        parts[1].alias("name"),
    )


def _candidate_keys(entries: DataFrame) -> Column:
    """Build lookup keys from a URL's host suffixes and path prefixes, limited to the lengths each entry kind uses."""
    host_label_count = F.size(F.split("host", r"\."))
    path_length = F.length("path")
    # Safe to collect: at most three rows, with list sizes bounded by the longest entry.
    lengths_by_kind = (
        entries.groupBy("kind")
        .agg(F.collect_set(host_label_count), F.collect_set(path_length))
        .collect()
    )

    def build_keys(
        kind: str, label_counts: list[int], path_lengths: list[int]
    ) -> Column:
        hosts = F.array_distinct(
            F.array(*[F.substring_index("host", ".", -count) for count in label_counts])
        )
        prefix_lengths = F.filter(
            F.lit(path_lengths), lambda length: length <= F.length("path")
        )
        return F.flatten(
            F.transform(
                hosts,
                lambda host: F.transform(
                    prefix_lengths,
                    lambda n: _lookup_key(F.lit(kind), host, F.left("path", n)),
                ),
            )
        )

    return F.concat(
        F.array().cast("array<string>"), *[build_keys(*row) for row in lengths_by_kind]
    )
