"""Small synthetic test documents and plain Python reference implementations of the operators."""

import random
import re
import string
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from searchlake.llm.tables import SCHEMAS
from searchlake.llm.tokens import resolve_tokenizer_path
from searchlake.workspace import create_local_df

# Text fragments that exercise boundary cases in splitting, normalisation and lowercasing.
EDGE_CASE_FRAGMENTS = [
    *"aZé×÷ßİΣσǰJ7٣_#<|.,;:!?'\"-",
    *" \t\n\r\x0b\x0c\x00\x1c\x85\xa0\u1680\u2003\u2028\u3000\u200b\ufeff\u0301\u030c\u0338",
    *[
        " ",
        " ",
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "the",
        "Word",
        "漢字",
        "हिंदी",
        "한",
        "\u1112\u1161",
        "😀",
        "\U00031350",
    ],
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "key row words word term hash weight position rank length ids piece start offset salt fingerprint leader component "
    "measures kept nearest score rejected licenses sentence_ids host path keys hits rule verdict step kind call json"
).split() + ["odd name.with a dot"]


def generate_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 40)))
        for _ in range(count)
    ]


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls, blanks, very long text, and duplicate texts, rows and IDs."""
    texts = [
        None,
        "",
        " \n\t ",
        "one",
        generate_text(1, 40_000),
        "x" * 5000,
        generate_text(2, 80),
        generate_text(2, 80),
        *generate_edge_case_texts(60),
    ]
    duplicate_id_rows = [
        (900, generate_text(3, 70)),
        (900, generate_text(3, 70)),
        (901, generate_text(4, 60)),
        (901, generate_text(5, 60)),
    ]
    boundary_id_rows = [
        (None, generate_text(6, 60)),
        (None, None),
        (-(1 << 63), "lowest id"),
        ((1 << 63) - 1, "highest id"),
    ]
    return [*enumerate(texts), *duplicate_id_rows, *boundary_id_rows]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit("clash").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text[, lang]) rows and add conflicting columns."""
    return with_conflicting_columns(
        create_local_df(spark, rows, SCHEMAS["documents"]).repartition(3)
    )


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_simhash(text: str | None, shingle_size: int, weighted: bool) -> int:
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[i : i + shingle_size]).encode()
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    weights = np.array(
        [min(len(shingle), 24) if weighted else 1 for shingle in shingles]
    )
    return sum(
        1 << bit
        for bit in range(64)
        if np.where(hashes >> bit & 1, weights, -weights).sum() > 0
    )


def reference_clusters(fingerprints: set[int], radius: int) -> dict[int, int]:
    """Map each fingerprint to the minimum of its connected component, using all-pairs Hamming distance."""
    clusters = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if ((a ^ b) % 2**64).bit_count() <= radius and clusters[a] is not clusters[b]:
            clusters[a] |= clusters[b]
            clusters.update(dict.fromkeys(clusters[b], clusters[a]))
    return {fingerprint: min(members) for fingerprint, members in clusters.items()}


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def generate_clustered_fingerprints(seed: int) -> set[int]:
    """Generate fingerprints from random walks that flip up to six bits per step, plus one dense cluster."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1}
    for _ in range(40):
        bits = rng.getrandbits(64)
        for _ in range(6):
            fingerprints.add(
                bits := bits
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 14)
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 6)))
        for _ in range(250)
    }
    return set(map(signed, fingerprints))
