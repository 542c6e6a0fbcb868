"""Word-by-word translation trained on translated queries, using IBM Model 1 (Brown et al., 1993)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchlake.functions.search import words
from searchlake.operators.joins import lookup_join, with_group_aggregates
from searchlake.workspace import IterationCheckpoint, materialize, scratch_scope

ITERATIONS = 5
# Probabilities within this tolerance are tied, since floating-point sums depend on summation order.
TIE_TOLERANCE = 1e-9
SOURCE_WORD_KEY = ["source_lang", "source_word"]
WORD_PAIR_KEY = [*SOURCE_WORD_KEY, "spanish_word"]
# Text pairs with more alignment cells than this are exploded across multiple tasks.
LONG_PAIR_CELLS = 1024


def estimate_word_probabilities(
    pairs: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Estimate (source_lang, source_word, spanish_word, probability) from distinct (source_lang, text, translated).

    Runs expectation-maximization (EM) from uniform probabilities. Each iteration distributes a weight of 1 per
    Spanish word across its text pair's source words, in proportion to their translation probabilities, then
    normalizes each source word's weights to sum to 1. The iterations use numeric IDs instead of words.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    checkpoint = IterationCheckpoint(pairs.sparkSession)
    with scratch_scope():
        cells = materialize(_assign_word_ids(materialize(_alignment_cells(pairs))))
        shares = cells.drop(*WORD_PAIR_KEY)
        for _ in range(iterations - 1):
            shares = checkpoint.store(lambda: _reestimate_shares(shares))
        return checkpoint.store(lambda: _probabilities_with_words(shares, cells))


def most_probable_words(probabilities: DataFrame) -> DataFrame:
    """Return the most probable (source_lang, source_word, spanish_word) for each source word.

    Ties go to the lexicographically greatest Spanish word. `probabilities` is scanned several times, so pass a
    materialized DataFrame such as the result of `estimate_word_probabilities`.
    """
    max_probs = probabilities.groupBy(*SOURCE_WORD_KEY).agg(
        F.max("probability").alias("highest")
    )
    tied = lookup_join(probabilities, max_probs, SOURCE_WORD_KEY).filter(
        F.col("probability") >= F.col("highest") - TIE_TOLERANCE
    )
    return tied.groupBy(*SOURCE_WORD_KEY).agg(
        F.max("spanish_word").alias("spanish_word")
    )


def learn_glossary(pairs: DataFrame) -> DataFrame:
    """Learn the most probable Spanish translation of each lowercased source word."""
    lowercased = pairs.select(
        "source_lang", F.lower("text").alias("text"), "translated"
    ).distinct()
    return most_probable_words(estimate_word_probabilities(lowercased))


def translate_by_word(texts: DataFrame, glossary: DataFrame) -> DataFrame:
    """Add a `predicted` Spanish translation to each (source_lang, text), using a glossary from `learn_glossary`."""
    return apply_glossary(texts, glossary, F.lower("word")).select(
        *texts.columns, "predicted"
    )


def apply_glossary(
    texts: DataFrame, glossary: DataFrame, lookup_key: Column
) -> DataFrame:
    """Add `predicted`, `known_words` and `unknown_words` to each (source_lang, text).

    `lookup_key` derives the join key from each `word`. Unknown words and texts without words are left unchanged.
    """
    texts_with_id = materialize(
        texts.withColumn("text_id", F.monotonically_increasing_id())
    )
    tokens = texts_with_id.select(
        "text_id",
        "source_lang",
        F.posexplode(words(F.col("text"))).alias("index", "word"),
    )
    tokens = lookup_join(
        tokens.withColumn("source_word", lookup_key), glossary, SOURCE_WORD_KEY, "left"
    )
    sorted_tokens = F.sort_array(
        F.collect_list(
            F.struct("index", F.coalesce("spanish_word", "word").alias("word"))
        )
    )
    predictions = tokens.groupBy("text_id").agg(
        F.array_join(sorted_tokens["word"], " ").alias("predicted"),
        F.count("spanish_word").alias("known_words"),
        F.count_if(F.col("spanish_word").isNull()).alias("unknown_words"),
    )
    counts = [
        F.coalesce(name, F.lit(0)).cast("int").alias(name)
        for name in ("known_words", "unknown_words")
    ]
    joined = texts_with_id.join(predictions.hint("merge"), "text_id", "left")
    return joined.select(
        *texts.columns, F.coalesce("predicted", "text").alias("predicted"), *counts
    )


def _word_counts(tokens: Column, prefix: str) -> Column:
    def with_count(word: Column) -> Column:
        count = F.size(tokens) - F.size(F.array_remove(tokens, word))
        return F.struct(word.alias(f"{prefix}_word"), count.alias(f"{prefix}_count"))

    return F.transform(F.array_distinct(tokens), with_count)


def _alignment_cells(pairs: DataFrame) -> DataFrame:
    """Build one alignment `cell` per source word and `slot` (a distinct Spanish word in a text pair).

    A slot's row count is bounded by the length of one text. `share` is the part of the slot's weight assigned to
    the source word under uniform probabilities.
    """
    tokenized = pairs.withColumns(
        {"source": words(F.col("text")), "spanish": words(F.col("translated"))}
    )
    is_long = F.size("source").cast("bigint") * F.size("spanish") > LONG_PAIR_CELLS

    def build_slots(texts: DataFrame) -> DataFrame:
        counts = {
            side: _word_counts(F.col(side), side) for side in ("source", "spanish")
        }
        with_counts = texts.withColumns({"length": F.size("source"), **counts})
        return with_counts.select(
            "source_lang", "source", "length", F.inline("spanish")
        )

    # Rebalance slots before exploding them so the cells of a long pair are generated across multiple tasks.
    slots = build_slots(tokenized.filter(~is_long)).union(
        build_slots(tokenized.filter(is_long)).hint("rebalance")
    )
    cells = slots.withColumn("slot", F.monotonically_increasing_id()).select(
        "*", F.inline("source")
    )
    share = (
        F.col("spanish_count") * F.col("source_count").cast("double") / F.col("length")
    )
    return cells.withColumns(
        {"cell": F.monotonically_increasing_id(), "share": share}
    ).drop("source", "length")


def _assign_word_ids(cells: DataFrame) -> DataFrame:
    """Assign `source` word IDs and `pair` IDs relative to them. Only a word pair's first cell retains the words."""
    word_key = ["source_word", "source_lang"]
    with_ids = with_group_aggregates(
        cells, F.min("cell"), {"source": word_key, "pair": [*word_key, "spanish_word"]}
    )
    word_cols = {
        name: F.when(F.col("cell") == F.col("pair"), F.col(name))
        for name in WORD_PAIR_KEY
    }
    return with_ids.withColumns(
        {**word_cols, "pair": F.col("pair") - F.col("source")}
    ).drop("cell")


def _with_probability(shares: DataFrame) -> DataFrame:
    with_totals = with_group_aggregates(
        shares, F.sum("share"), {"total": ["source"], "weight": ["source", "pair"]}
    )
    return with_totals.withColumn("probability", F.col("weight") / F.col("total"))


def _reestimate_shares(shares: DataFrame) -> DataFrame:
    weighted = _with_probability(shares).withColumn(
        "claim", F.col("source_count") * F.col("probability")
    )
    share = (
        F.col("spanish_count")
        * F.col("claim")
        / F.sum("claim").over(Window.partitionBy("slot"))
    )
    return weighted.withColumn("share", share).select(*shares.columns)


def _probabilities_with_words(shares: DataFrame, cells: DataFrame) -> DataFrame:
    pair_key = ["source", "pair"]
    probabilities = _with_probability(shares.select(*pair_key, "share")).groupBy(
        *pair_key
    )
    probabilities = probabilities.agg(F.max("probability").alias("probability"))
    word_lookup = cells.dropna(subset=WORD_PAIR_KEY).select(*pair_key, *WORD_PAIR_KEY)
    return probabilities.join(word_lookup.hint("merge"), pair_key).select(
        *WORD_PAIR_KEY, "probability"
    )
