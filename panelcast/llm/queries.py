"""Training-data jobs over the `documents` table: functions of (spark, input folder).

Each applies one operator to the whole table and returns its result as ids,
counts and digests. The operators themselves take DataFrames. The vocabulary
files of public tokenizers lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.alignment import align_tokenizers
from panelcast.llm.fingerprints import fingerprint_documents
from panelcast.llm.language import identify_languages
from panelcast.llm.mixing import mix_sources, word_count
from panelcast.llm.near_duplicates import similar_components
from panelcast.llm.ordered_packing import pack_in_order
from panelcast.llm.packing import pack_documents
from panelcast.llm.personal_data import scan_personal_data
from panelcast.llm.quality import score_quality
from panelcast.llm.repeats import remove_repeats
from panelcast.llm.secrets import scan_secrets
from panelcast.llm.tokens import count_tokens
from panelcast.sources.stages import checkpoint_root


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _last(rows: DataFrame, column: str) -> DataFrame:
    """The rows with this column after the others."""
    return rows.select(*(c for c in rows.columns if c != column), column)


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, access keys, hexadecimal keys and checksummed tokens in each document."""
    return _last(scan_secrets(documents(spark, folder)), "n_checked")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to: shingles of five words, similarity of 0.8."""
    return similar_components(documents(spark, folder))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like those labelled as good, with the statistics behind the rules."""
    return score_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 13 words or more that an earlier one has."""
    return remove_repeats(documents(spark, folder)).drop("kept")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a context of 512."""
    return count_tokens(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2 in turn."""
    checkpoint_root(spark)
    return _last(mix_sources(documents(spark, folder).select("doc_id", "source", word_count().alias("size")).checkpoint()), "source")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy, and how alike they are."""
    return fingerprint_documents(documents(spark, folder))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document."""
    return _last(scan_personal_data(documents(spark, folder)), "n_loose")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them; the others are marked as held out."""
    rows = documents(spark, folder).withColumn("fold", F.crc32(F.col("doc_id").cast("string")) % 3)
    texts = rows.select("doc_id", "text", F.coalesce(F.col("fold") == 1, F.lit(False)).alias("held_out"))
    return identify_languages(texts, rows.where("fold != 1")).drop("text")


def ordered_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens in the table's order, cut at ends of sentences."""
    return pack_in_order(documents(spark, folder), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in each document."""
    models = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(documents(spark, folder), f"{models}/byte_bpe_50k.json", f"{models}/piece_bpe_32k.model")
