"""From raw documents to packed training sequences, in stages that each read the last one's output.

Toxic documents go, then near-duplicates but one of each group, then documents that hold
benchmark questions. Personal data is replaced, and the tokens are packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hookline.llm import decontamination, jobs, neardup, packing, pii, tokens, toxicity
from hookline.llm.common import materialize, read_documents
from hookline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, toxicity.learn_grammar(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return neardup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pii.with_surrogates(docs, jobs.SURROGATE_KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids, and the sequence and offset where each stands."""
    vocabulary = tokens.read_vocabulary(tokens.default_vocabulary(jobs.SEQUENCE_VOCABULARY))
    return packing.pack_pieces(packing.cut_documents(docs, vocabulary, jobs.SEQUENCE_END))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's output is stored and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
