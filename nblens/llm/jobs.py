"""Jobs over whole tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nblens.llm import (alignment, dialogues, language_model, languages, minhash, mixing, neighbours, packing, quality,
                        repeats, simhash, token_files, tokens)
from nblens.sources.store import shared_root


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document."""
    return mixing.mix_counts(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "part")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, symbol, line and repetition counts of each document, and whether the rules keep it."""
    return quality.judge(documents(spark, data_dir)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages of 20 words, and a digest of those kept."""
    kept = F.regexp_replace(F.btrim(F.coalesce("kept_text", F.lit("")), F.lit(quality.SPACES)),
                            r"[\x20\x09-\x0D]+", " ")
    return repeats.remove_repeats(documents(spark, data_dir)).select(
        "doc.doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


END_ID = 2


def document_pieces(docs: DataFrame) -> DataFrame:
    """``docs`` as token ids, in pieces of at most 1,024."""
    ids = tokens.with_token_ids(docs, tokens.vocabulary_path("byte_bpe_50k.json"), END_ID)
    return packing.cut_pieces(ids)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document, or of each piece of a long one, in sequences of 1,024 tokens."""
    return packing.pack(document_pieces(documents(spark, data_dir)).withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and list what the files hold."""
    path = f"{shared_root(spark)}/nblens/token-files/{uuid.uuid4().hex}"
    token_files.write_documents(documents(spark, data_dir), path, tokens.vocabulary_path("word_bpe_49k.json"), END_ID)
    return token_files.read_tokens(spark, path).select(
        "doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as each of its participants sees it, with what the model learns of each turn."""
    return dialogues.perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each web page, learnt from the documents' language labels."""
    return languages.identify(spark.read.parquet(f"{data_dir}/pages.parquet"), documents(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 20)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of each document under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score(documents(spark, data_dir), F.coalesce(held_out, F.lit(False)))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document among those that share 85 % of their five-word runs."""
    return minhash.near_duplicates(documents(spark, data_dir))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a sentencepiece model line up in each document."""
    return alignment.align(documents(spark, data_dir), tokens.vocabulary_path("byte_bpe_50k.json"),
                           tokens.vocabulary_path("piece_bpe_32k.model"))
