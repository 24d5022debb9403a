"""From raw documents to packed training sequences, in five stages over the whole corpus.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the one before it kept.
``run`` writes every stage's result to the shared folder and reads it back for the next, so a
stage is never computed twice and a lost executor costs only the tasks it held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nblens.llm import jobs, mixing, packing, quality, repeats, simhash
from nblens.sources.store import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that also stand earlier in the corpus."""
    return repeats.without_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all pieces of documents, and their places in training sequences."""
    return packing.pack(jobs.document_pieces(docs))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
