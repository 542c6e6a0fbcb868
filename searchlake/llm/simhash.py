"""SimHash fingerprints (Charikar, 2002) and the search for near ones (Manku, Jain and Das Sarma, 2007).

Everything here runs on built-in functions.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchlake.llm.tables import document_key, lower_ascii, sanitize_text
from searchlake.operators.joins import lookup_join
from searchlake.workspace import materialize

BITS = 64
WORD = r"[^\x20\x09-\x0D]+"
# One very long word, such as an encoded image, must not outvote the prose around it.
MAX_TERM_WEIGHT = 24
MAX_TABLES = 64
TILE_FINGERPRINTS = 1024


def fingerprint_documents(
    documents: DataFrame, shingle_words: int = 2, weighted: bool = True
) -> DataFrame:
    """(doc_id, fingerprint) for each distinct (doc_id, text), null ids included; see `simhash`.

    No rows give no rows. Other columns are ignored.
    """
    fingerprints = simhash(
        documents, document_key(), sanitize_text(), shingle_words, weighted
    )
    return fingerprints.select("key.doc_id", "fingerprint")


def simhash(
    rows: DataFrame,
    key: Column,
    text: Column,
    shingle_words: int = 2,
    weighted: bool = True,
) -> DataFrame:
    """(key, fingerprint) of each whole `text`, as a bigint. Rows with the same key must have the same text.

    The terms are all runs of `shingle_words` words, with A-Z in lower case and one space between the words; a
    shorter text is one term. Each occurrence votes for the set bits of its XXH64 and against the others. If
    `weighted`, its vote counts as much as the term has bytes, since long terms are rare ones. A bit is set where the
    votes add up to more than zero, so a tie gives 0, and a null text or one without words has fingerprint 0.

    The votes are summed in the task that reads the text, so one row per key is shuffled. Repeats of a row multiply
    all its sums alike, which leaves the fingerprint as it is.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    split = rows.select(
        key.alias("key"),
        F.regexp_extract_all(lower_ascii(text), F.lit(WORD), 0).alias("words"),
    )
    count = F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    shifted = {
        f"word_{place}": F.slice("words", place + 1, count)
        for place in range(shingle_words)
    }
    shingles = F.arrays_zip(*[words.alias(name) for name, words in shifted.items()])
    terms = split.select("key", F.explode_outer(shingles).alias("shingle"))
    terms = terms.withColumn(
        "term", F.concat_ws(" ", *[f"shingle.{name}" for name in shifted])
    )
    weight = F.least(F.octet_length("term"), F.lit(MAX_TERM_WEIGHT if weighted else 1))
    votes = terms.withColumns({"hash": F.xxhash64("term"), "weight": weight})
    majority = "IF(2 * sum(((hash >>> {0}) & 1) * weight) > sum(weight), 1L << {0}, 0L)"
    won = F.array(*[F.expr(majority.format(bit)) for bit in range(BITS)])
    fingerprint = F.reduce(
        won, _signed_bigint_literal(0), lambda bits, bit: bits.bitwiseOR(bit)
    )
    return votes.groupBy("key").agg(fingerprint.alias("fingerprint"))


def hamming_distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def hamming_similarity(a: Column, b: Column) -> Column:
    """The share of equal bits: 1 for equal texts, about a half for unrelated ones."""
    return 1 - hamming_distance(a, b) / BITS


def as_hex(fingerprint: Column | str) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def find_near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = TILE_FINGERPRINTS
) -> DataFrame:
    """(fingerprint, near) rows that list, once, every other distinct `fingerprint` within `radius` bits.

    The bits are cut into blocks, of which two near fingerprints differ in at most `radius`. There is one table for
    each choice of the remaining blocks as the leading key, and only fingerprints with the same key are compared.
    A crowded key is cut into tiles of about `tile_size`, which different tasks compare. A list comes from one tile,
    so a fingerprint may have several rows; it has none if nothing is near. Copies count once and nulls are ignored.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    distinct = materialize(fingerprints.select("fingerprint").dropna().distinct())
    tables = _block_table_masks(distinct.count(), radius)
    keys = F.array(
        *[
            F.col("fingerprint").bitwiseAND(_signed_bigint_literal(mask))
            for mask, _ in tables
        ]
    )
    entries = distinct.select("fingerprint", F.posexplode(keys).alias("table", "key"))
    sizes = entries.groupBy("table", "key").count().filter("count > 1")
    shared = materialize(
        sizes.select("table", "key", F.ceil(F.col("count") / tile_size).alias("tiles"))
    )
    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
    tiled = lookup_join(entries, shared, ["table", "key"]).groupBy(
        "table", "key", "tiles", tile
    )
    tiles = materialize(tiled.agg(F.collect_list("fingerprint").alias("members")))
    tiles = tiles.withColumn(
        "partner", F.explode(F.sequence(_signed_bigint_literal(0), F.col("tiles") - 1))
    )
    partners = tiles.selectExpr(
        "table", "key", "partner AS tile", "tile AS partner", "members AS candidates"
    )
    met = tiles.join(partners.hint("merge"), ["table", "key", "tile", "partner"])
    skipped = F.array(
        *[
            F.array(*map(_signed_bigint_literal, blocks)).cast("array<bigint>")
            for _, blocks in tables
        ]
    )[F.col("table")]

    def with_near(member: Column) -> Column:
        def is_found_here(other: Column) -> Column:
            # A pair that also agrees in a skipped block belongs to an earlier table.
            is_first = F.forall(
                skipped, lambda block: member.bitwiseXOR(other).bitwiseAND(block) != 0
            )
            return (
                (hamming_distance(member, other) <= radius)
                & (member != other)
                & is_first
            )

        return F.struct(
            member.alias("fingerprint"),
            F.filter("candidates", is_found_here).alias("near"),
        )

    return met.select(
        F.inline(
            F.filter(
                F.transform("members", with_near),
                lambda found: F.size(found["near"]) > 0,
            )
        )
    )


def summarize_neighbours(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """(fingerprint, n_near, nearest) for those that have others within `radius`. A tie goes to the lowest."""
    ranked = F.transform(
        "near",
        lambda other: F.struct(
            hamming_distance(F.col("fingerprint"), other), other.alias("other")
        ),
    )
    lists = find_near_fingerprints(fingerprints, radius)
    summaries = lists.select(
        "fingerprint", F.size("near").alias("size"), F.array_min(ranked).alias("best")
    )
    return summaries.groupBy("fingerprint").agg(
        F.sum("size").alias("n_near"), F.min("best")["other"].alias("nearest")
    )


def _block_table_masks(count: int, radius: int) -> list[tuple[int, list[int]]]:
    """For each table, the mask of its key and the masks of the blocks that it skips before its last one.

    More blocks give longer keys but more tables. This takes the fewest whose keys tell `count` fingerprints apart.
    """
    blocks = radius + 1
    while (
        BITS * (blocks - radius) // blocks < count.bit_length() + 2
        and math.comb(blocks + 1, radius) <= MAX_TABLES
    ):
        blocks += 1
    masks = [
        (1 << BITS * (block + 1) // blocks) - (1 << BITS * block // blocks)
        for block in range(blocks)
    ]
    return [
        (
            sum(leading),
            [mask for mask in masks if mask < leading[-1] and mask not in leading],
        )
        for leading in combinations(masks, blocks - radius)
    ]


def _signed_bigint_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> (BITS - 1) << BITS)).cast("bigint")
