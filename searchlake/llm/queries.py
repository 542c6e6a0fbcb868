"""Queries that run the corpus operators with default parameters on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm.bpe import decode_documents, encode_documents
from searchlake.llm.language import fit_language_model, identify_languages
from searchlake.llm.licenses import scan_licenses
from searchlake.llm.near_duplicates import near_duplicate_groups
from searchlake.llm.packing import chunk_documents, pack_pieces
from searchlake.llm.repetition import evaluate_document_quality
from searchlake.llm.simhash import as_hex
from searchlake.llm.tables import read_table
from searchlake.llm.token_store import read_token_store, write_token_store
from searchlake.llm.tokens import resolve_tokenizer_path
from searchlake.llm.url_filter import classify_urls
from searchlake.workspace import make_scratch_path, create_local_df

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
FOLDS, HELD_OUT_FOLD = 4, 2

# (host, path, verdict)
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# A sample blocklist of tracking, adult, gambling and spam sites under the reserved example domains.
BLOCKED_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
BLOCKED_HOSTS = tuple(
    f"{site}.example.{tld}" for site in BLOCKED_SITES for tld in ("com", "net", "org")
)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    documents = read_table(spark, folder, "documents")
    chunks = chunk_documents(
        documents, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses declared in each document and the most restrictive license category among them."""
    return scan_licenses(read_table(spark, folder, "documents"))


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document with word-level BPE, returning digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    encoded = encode_documents(read_table(spark, folder, "documents"), tokenizer_path)
    hashed = encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        "ids",
    )
    return (
        decode_documents(hashed, tokenizer_path)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


def repetition_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return evaluate_document_quality(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. The quarter of documents marked `held_out` is excluded from training."""
    documents = read_table(spark, folder, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to `BLOCKED_HOSTS`."""
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    blocklist = create_local_df(
        spark, [(host, "") for host in BLOCKED_HOSTS], "host string, path string"
    )
    return classify_urls(read_table(spark, folder, "pages"), rules, blocklist)


def stored_tokens(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset and token id checksum."""
    output_path = output_path or make_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, folder, "documents"),
        output_path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    )
    return (
        read_token_store(spark, output_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", as_hex("fingerprint"))
