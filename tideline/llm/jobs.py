"""Jobs over a folder of Parquet tables: documents, labels, embeddings and conversations.

Each takes (spark, folder) and returns its whole result. Tokenizer files are
looked for in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tideline.llm import (ball_tree, bpe, chat, licenses, mixing, multi_index, packing, quality, secrets, simhash,
                          toxicity)
from tideline.sources.tables import read_table

# One byte-level BPE vocabulary, as a tokenizers file and as a rank file.
TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_path(name: str = TOKENIZER) -> str:
    """Path of a file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; its number of tokens and digests of tokens and text."""
    return bpe.token_digests(bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_path()))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials and random-looking strings in every document."""
    return secrets.secret_report(secrets.find_secrets(read_table(spark, folder, "documents")))


def format_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation from each participant's perspective."""
    return chat.rotate_perspectives(read_table(spark, folder, "conversations"))


def search_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one."""
    return ball_tree.exact_top_k(read_table(spark, folder, "embeddings"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of sources to target weights takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Learn a lexicon from four fifths of the labelled documents and score every document."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", toxicity.is_held_out(scored["doc_id"]).alias("held_out"), "score", "predicted")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and name its group of near-duplicates."""
    return simhash.hex_fingerprints(simhash.near_duplicates(read_table(spark, folder, "documents")))


def search_nearby(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return multi_index.nearest_neighbours(read_table(spark, folder, "embeddings"))


def pack_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise every document and pack the tokens into rows of equal length."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(RANKS))


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Co-train on text and metadata, and score the quality of every document; those under 0.5 aren't worth keeping."""
    docs = read_table(spark, folder, "documents")
    scored = quality.score_quality(docs, quality.fit_quality(docs, read_table(spark, folder, "labels")))
    return scored.withColumn("keep", scored["score"] >= 0.5)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licenses that every document names or quotes."""
    return licenses.license_report(read_table(spark, folder, "documents"))
