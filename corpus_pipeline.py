"""Corpus pipeline: language identification, quality filtering, near-duplicate removal and sequence packing.

Each stage takes (spark, docs, sf_dir). Its output is materialized as Parquet and read by the next stage, so no stage
is computed twice and an executor failure only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlake.llm.language import fit_language_model, filter_identified_documents
from searchlake.llm.near_duplicates import drop_near_duplicates
from searchlake.llm.packing import chunk_documents, pack_pieces
from searchlake.llm.queries import (
    BYTE_TOKENIZER,
    END_ID,
    MAX_BIT_DISTANCE,
    SEQUENCE_TOKENS,
    SHINGLE_WORDS,
)
from searchlake.llm.repetition import filter_by_quality
from searchlake.llm.tables import read_table
from searchlake.llm.tokens import resolve_tokenizer_path
from searchlake.workspace import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language identifier on the labelled documents and keep the documents that match a known language."""
    return filter_identified_documents(docs, fit_language_model(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short or too repetitive."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence."""
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
