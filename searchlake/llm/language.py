"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector over hashed n-grams of its lowercased UTF-8 bytes, and is
assigned the language of the centroid with the highest cosine similarity. Short texts are far from every centroid, so
the rejection threshold is relative to the baseline similarity of labelled texts of the same language and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.llm.batches import (
    get_string_buffers,
    to_list_array,
    run_starts,
    split_batches,
    slice_by_text_size,
)
from searchlake.llm.tables import sanitize_text
from searchlake.workspace import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
NGRAM_SIZES = (2, 3, 4)
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
# Knuth's multiplier for hashing 32-bit integers.
HASH_MULTIPLIER = np.uint32(2654435761)
SLICE_BYTES = 64 << 10
# Together with the number of centroids per language, this bounds the size of the broadcast model.
MAX_LANGUAGES = 512
TEXTS_PER_CENTROID = 25
CLUSTERING_STEPS = 10
# A text's length band is the bit length of its size in bytes.
NUM_LENGTH_BANDS = 33
COSINE_SCALE = 1_000_000
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean, length_band int"


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format: row i is the slice `offsets[i]:offsets[i + 1]` of `features` and `weights`."""

    offsets: np.ndarray
    features: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. Each entry of `languages` has a `centroids` column and a `usual_cosine` row, by length band."""

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    usual_cosine: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on the (text, lang) rows that have a non-null language and at least one letter.

    If no rows qualify, the model has no languages. Document frequencies and baseline cosine similarities use all
    qualifying rows. Centroids are fitted on a hash-based sample of at most `sample_per_language` distinct texts per
    language, so duplicates and row order do not affect the sample.
    """
    labelled = labelled.select(sanitize_text().alias("text"), "lang").filter(
        F.col("lang").isNotNull()
    )
    labelled = labelled.filter(F.col("text").rlike(LETTER))
    sample = _sample(labelled, sample_per_language)
    idf = _compute_idf(labelled)
    vectors = sample.mapInArrow(
        partial(_vectorize_sample, idf),
        "lang string, hash bigint, features array<int>, weights array<float>",
    )

    def fit_centroids(texts: pa.Table) -> pa.Table:
        return _cluster(texts, centroids_per_language)

    clusters = (
        vectors.groupBy("lang")
        .applyInArrow(
            fit_centroids, "lang string, number bigint, centroid array<float>"
        )
        .toArrow()
    )
    clusters = clusters.sort_by([("lang", "ascending"), ("number", "ascending")])
    centroids = (
        pc.list_flatten(clusters["centroid"]).to_numpy().reshape(-1, FEATURES).T.copy()
    )
    model = LanguageModel(
        tuple(clusters["lang"].to_pylist()),
        idf,
        centroids,
        np.zeros((len(clusters), NUM_LENGTH_BANDS)),
    )
    return replace(model, usual_cosine=_compute_baseline_cosines(labelled, model))


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_closeness: float = 0.4
) -> DataFrame:
    """Return (doc_id, lang_pred, score, rejected) for each (doc_id, text) row, based only on its full text.

    `score` is the cosine similarity to the nearest centroid; ties go to the language that sorts first. A text is
    `rejected` if its score is below `min_closeness` times the baseline. Null texts and texts without letters are
    labelled `und`, scored 0 and rejected, as is every text if the model has no languages. Each input row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored.
    """
    predictions = documents.select(
        "doc_id", _predict_language(documents, model, min_closeness).alias("nearest")
    )
    return predictions.select(
        "doc_id", "nearest.lang_pred", "nearest.score", "nearest.rejected"
    )


def filter_identified_documents(
    documents: DataFrame, model: LanguageModel, min_closeness: float = 0.4
) -> DataFrame:
    """Return the rows that `identify_languages` does not reject, preserving all columns."""
    return documents.filter(
        ~_predict_language(documents, model, min_closeness)["rejected"]
    )


def _predict_language(
    documents: DataFrame, model: LanguageModel, min_closeness: float
) -> Column:
    # Append an all-zero sentinel centroid for the undetermined language.
    languages = pa.array([*model.languages, UNDETERMINED])
    thresholds = np.vstack(
        [min_closeness * model.usual_cosine, np.full(NUM_LENGTH_BANDS, np.inf)]
    )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.idf, np.pad(model.centroids, [(0, 0), (0, 1)]))
    )

    def predict_slice(texts: pa.Array, has_letter: np.ndarray) -> pa.StructArray:
        idf, centroids = broadcast_model.value
        similarities = _cosine_similarities(_tf_idf(texts, idf), centroids)
        best_index = np.where(
            has_letter, similarities.argmax(axis=1), len(languages) - 1
        )
        score = (
            similarities[np.arange(len(texts)), best_index]
            .astype(np.float64)
            .clip(0, 1)
        )
        band = np.frexp(pc.binary_length(texts).to_numpy())[1]
        fields = [
            languages.take(best_index),
            score,
            score < thresholds[best_index, band],
            band,
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "rejected", "length_band"]
        )

    @F.arrow_udf(PREDICTION_SCHEMA)
    def nearest_centroid(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, LETTER).to_numpy(
            zero_copy_only=False
        )
        return pa.concat_arrays(
            [
                predict_slice(texts[rows], has_letter[rows])
                for rows in slice_by_text_size(texts, SLICE_BYTES)
            ]
        )

    return nearest_centroid(sanitize_text())


def _ngram_counts(texts: pa.Array) -> SparseVectors:
    """Count hashed byte n-grams after space-padding each text and collapsing runs of ASCII non-letters to a space."""
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
        )
    )
    in_word = (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)
    keep_mask = in_word | run_starts(in_word)
    keep_mask[offsets[:-1]] = True
    text_bytes = np.where(in_word, data, np.uint8(ord(" ")))[keep_mask].astype(
        np.uint32
    )
    row_base_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    row_keys = np.repeat(row_base_keys[:-1], np.diff(offsets))[keep_mask]
    ngrams, keys = text_bytes, []
    for size in range(2, max(NGRAM_SIZES) + 1):
        ngrams = ngrams[:-1] << 8 | text_bytes[size - 1 :]
        if size in NGRAM_SIZES:
            within_text = row_keys[: len(ngrams)] == row_keys[size - 1 :]
            keys.append(
                (
                    row_keys[size - 1 :]
                    | ngrams * HASH_MULTIPLIER >> (32 - FEATURE_BITS)
                )[within_text]
            )
    keys = np.sort(np.concatenate(keys))
    start_indices = np.flatnonzero(run_starts(keys))
    unique_keys = keys[start_indices]
    counts = np.diff(start_indices, append=len(keys))
    return SparseVectors(
        np.searchsorted(unique_keys, row_base_keys),
        (unique_keys & (FEATURES - 1)).astype(np.intp),
        counts,
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    offsets, features, counts = _ngram_counts(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    for start, end in pairwise(offsets.tolist()):
        row = weights[start:end]
        row /= np.sqrt(row @ row)
    return SparseVectors(offsets, features, weights)


def _cosine_similarities(vectors: SparseVectors, centroids: np.ndarray) -> np.ndarray:
    offsets, features, weights = vectors
    return np.stack(
        [
            weights[a:b] @ centroids.take(features[a:b], axis=0)
            for a, b in pairwise(offsets.tolist())
        ]
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    partial_counts = labelled.select("text").mapInArrow(
        _count_document_frequencies, "feature bigint, documents bigint"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(FEATURES + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_counts[FEATURES]) / (1 + doc_counts[:FEATURES]))
    ).astype(np.float32)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count document frequencies in one partition. The extra feature index `FEATURES` holds the document total."""
    doc_counts = np.zeros(FEATURES + 1, np.int64)
    for batch in split_batches(batches, "text", SLICE_BYTES):
        doc_counts += np.bincount(
            _ngram_counts(batch["text"]).features, minlength=FEATURES + 1
        )
        doc_counts[FEATURES] += len(batch)
    seen_features = np.flatnonzero(doc_counts)
    yield pa.record_batch(
        {"feature": seen_features, "documents": doc_counts[seen_features]}
    )


def _sample(labelled: DataFrame, sample_per_language: int) -> DataFrame:
    """Sample the text with the lowest hash per language and hash bucket. Only hashes are shuffled to select them."""
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    min_hashes = hashed.groupBy("lang", F.pmod("hash", sample_per_language)).agg(
        F.min("hash").alias("hash")
    )
    sample_keys = materialize(min_hashes.select("lang", "hash"))
    if sample_keys.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    return hashed.join(
        F.broadcast(sample_keys), ["lang", "hash"], "left_semi"
    ).distinct()


def _vectorize_sample(
    idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", SLICE_BYTES):
        offsets, features, weights = _tf_idf(batch["text"], idf)
        columns = [
            batch["lang"],
            batch["hash"],
            to_list_array(features.astype(np.int32), offsets),
            to_list_array(weights, offsets),
        ]
        yield pa.record_batch(columns, ["lang", "hash", "features", "weights"])


def _cluster(texts: pa.Table, max_centroids: int) -> pa.Table:
    """Run spherical k-means on one language's sample, with round-robin initialisation. Empty clusters are dropped."""
    texts = texts.sort_by("hash")
    features = texts["features"].combine_chunks()
    weights = texts["weights"].combine_chunks()
    vectors = SparseVectors(
        features.offsets.to_numpy(),
        features.values.to_numpy(),
        weights.values.to_numpy(),
    )
    num_clusters = int(np.clip(len(texts) // TEXTS_PER_CENTROID, 1, max_centroids))
    labels = np.arange(len(texts)) % num_clusters
    for _ in range(CLUSTERING_STEPS):
        flat_indices = (
            np.repeat(labels, np.diff(vectors.offsets)) * FEATURES + vectors.features
        )
        sums = np.bincount(
            flat_indices, vectors.weights, num_clusters * FEATURES
        ).reshape(num_clusters, FEATURES)[np.unique(labels)]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(
            np.float32
        )
        previous_labels = labels
        labels = _cosine_similarities(vectors, centroids.T.copy()).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
    centroid_ids = np.arange(len(centroids))
    columns = [
        texts["lang"][: len(centroid_ids)],
        centroid_ids,
        pa.array(list(centroids), pa.list_(pa.float32())),
    ]
    return pa.table(columns, ["lang", "number", "centroid"])


def _compute_baseline_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the mean score of correctly classified texts by language and length band, interpolating missing bands."""
    scored = labelled.select(
        "lang", _predict_language(labelled, model, 0).alias("nearest")
    ).select("lang", "nearest.*")
    # Use fixed-point integers so the sum does not depend on aggregation order.
    scaled_score = F.when(
        F.col("lang") == F.col("lang_pred"), F.floor(F.col("score") * COSINE_SCALE)
    )
    means = (
        scored.groupBy("lang", "length_band")
        .agg(F.try_divide(F.sum(scaled_score), F.count(scaled_score)))
        .collect()
    )
    band_means: dict[str, list[tuple[int, float]]] = {}
    for language, band, mean in sorted(row for row in means if row[2] is not None):
        band_means.setdefault(language, []).append((band, mean / COSINE_SCALE))
    baselines = [
        np.interp(range(NUM_LENGTH_BANDS), *zip(*band_means.get(language, [(0, 0.0)])))
        for language in model.languages
    ]
    return np.reshape(baselines, (-1, NUM_LENGTH_BANDS))
