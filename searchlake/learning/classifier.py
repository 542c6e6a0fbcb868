"""Naive Bayes classifier that predicts a query's language or section from its text.

The model is a table with one row of weights per feature and label band, so neither the vocabulary nor the label set
has to fit on one machine. Scoring is one join and one sum, which is partially aggregated before the shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.functions.aggregates import max_by_weight
from searchlake.functions.search import has_no_digits, words
from searchlake.functions.values import is_at_or_after, integer_divide
from searchlake.operators.joins import lookup_join
from searchlake.operators.ordered import number_rows
from searchlake.workspace import materialize

# Pseudocount per feature, distributed across labels in proportion to their total feature counts.
SMOOTHING = 2.0
LABELS_PER_BAND = 32
# Added to every query. Its weights are the class priors.
BIAS_FEATURE = ""

FeatureExtractor = Callable[[Column], Column]


def word_features(text: Column) -> Column:
    """Extract distinct lowercase words as features for topic classification."""
    return F.array_distinct(words(F.lower(text)))


def letter_features(text: Column) -> Column:
    """Extract distinct character trigrams and non-ASCII unigrams as features for language detection."""
    padded = F.concat(F.lit(" "), F.lower(F.trim(text)), F.lit(" "))
    trigrams = F.regexp_extract_all(padded, F.lit(r"(?s)(?=(...))."), 1)
    return F.array_union(trigrams, F.regexp_extract_all(padded, F.lit(r"\P{ASCII}"), 0))


def label_queries(records: DataFrame, label: Column, test_from: str) -> DataFrame:
    """Return (search_query, label, subset) for each digit-free query, using its most frequent `label` in the log.

    The subset is `unlabelled` if the query has no label, `test` if it was first received at or after `test_from`,
    and `train` otherwise.
    """
    label_stats = records.filter(has_no_digits(F.col("search_query"))).groupBy(
        "search_query", label.alias("label")
    )
    label_stats = label_stats.agg(
        F.count("*").alias("rows"), F.min("received_at").alias("first_seen")
    )
    queries = label_stats.groupBy("search_query").agg(
        max_by_weight(F.col("label"), F.col("rows")).alias("label"),
        F.min("first_seen").alias("first_seen"),
    )
    subset = F.when(F.col("label").isNull(), "unlabelled").when(
        is_at_or_after(F.col("first_seen"), test_from), "test"
    )
    return queries.select(
        "search_query", "label", subset.otherwise("train").alias("subset")
    )


def classify_queries(
    queries: DataFrame, extract_features: FeatureExtractor
) -> DataFrame:
    """Fit a model on the `train` subset from `label_queries` and add a `predicted` label to every query."""
    indexed_queries = materialize(
        queries.withColumn("query_id", F.monotonically_increasing_id())
    )
    feature = F.explode(
        F.array_append(extract_features(F.col("search_query")), BIAS_FEATURE)
    ).alias("feature")
    training = indexed_queries.filter(F.col("subset") == "train").select(
        "label", feature
    )
    feature_counts = materialize(training.groupBy("feature", "label").count())
    label_totals = feature_counts.groupBy("label").agg(
        F.sum("count").alias("sightings")
    )
    # Put the most frequent labels in the first band so that most features need only one row.
    labels = materialize(
        number_rows(label_totals, [F.desc("sightings"), "label"], "label_no")
    )
    band_size = min(LABELS_PER_BAND, labels.count() + 1)

    weighted_features = lookup_join(
        indexed_queries.select("query_id", feature),
        _compute_weights(feature_counts, labels, band_size),
        ["feature"],
    )
    scores = F.array(*[F.sum(F.get("weights", i)) for i in range(band_size)])
    band_scores = (
        weighted_features.groupBy("query_id", "band")
        .agg(scores.alias("scores"))
        .withColumn("score", F.array_max("scores"))
    )
    label_no = (
        F.col("band") * band_size + F.array_position("scores", F.col("score")) - 1
    )
    best_labels = band_scores.groupBy("query_id").agg(
        max_by_weight(label_no, F.col("score")).alias("label_no")
    )
    predictions = lookup_join(
        best_labels,
        labels.select("label_no", F.col("label").alias("predicted")),
        ["label_no"],
    )
    return indexed_queries.join(predictions, "query_id", "left").select(
        *queries.columns, "predicted"
    )


def _compute_weights(
    feature_counts: DataFrame, labels: DataFrame, band_size: int
) -> DataFrame:
    """Return (feature, band, weights) for bands of `band_size` labels, with null for unseen feature-label pairs.

    Weights are log odds scaled by 1e6 and stored as integers, so their sum is independent of summation order.
    """
    total_count = labels.agg(F.sum("sightings")).first()[0]
    log_odds = F.log1p(
        F.col("count") / (SMOOTHING * F.col("sightings") / F.lit(total_count))
    )
    weight = (
        F.when(F.col("feature") == BIAS_FEATURE, F.log("count")).otherwise(log_odds)
        * 1e6
    ).cast("int")
    feature_weights = lookup_join(feature_counts, labels, ["label"]).withColumn(
        "weight", weight
    )
    band = integer_divide(F.col("label_no"), band_size)
    index_in_band = F.col("label_no") % band_size
    weights = F.array(
        *[F.max(F.when(index_in_band == i, F.col("weight"))) for i in range(band_size)]
    )
    return materialize(
        feature_weights.groupBy("feature", band.alias("band")).agg(
            weights.alias("weights")
        )
    )
