"""The corpus operators bound to a folder of corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.llm import decontamination, licenses, neardup, neighbours, packing, pii, repeats, tokens, topk, toxicity, wavelet
from hookline.llm.common import read_documents
from hookline.session import scratch_path
from hookline.sources.tables import read_table

SEQUENCE_VOCABULARY, SEQUENCE_END = "byte_bpe_50k.json", 2
FILE_VOCABULARY, FILE_END = "word_bpe_49k.json", 1
SURROGATE_KEY = "hookline"


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best other vectors by inner product for every 50th embedding."""
    rows = read_table(spark, folder, "embeddings").where(topk.usable("embedding"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    return topk.top_k(vectors, vectors.where("id % 50 = 0"), 5).select(
        F.col("query_id"), F.col("rank").cast("int").alias("rank"), "vec_id", "score"
    )


def nearest_by_distance(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest other vectors for every 100th embedding."""
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(rows, rows.where("id % 100 = 0"), 10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces placed in sequences of 1024 tokens, with a checksum of their ids."""
    vocabulary = tokens.read_vocabulary(tokens.default_vocabulary(SEQUENCE_VOCABULARY))
    pieces = packing.cut_documents(read_documents(spark, folder), vocabulary, SEQUENCE_END)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names or quotes."""
    found = licenses.scan_licenses(read_documents(spark, folder))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")}).drop("spans")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    return neardup.near_duplicates(read_documents(spark, folder), size=2)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids as wavelet matrices and describe what is read back."""
    path = scratch_path(spark, "token-files")
    vocabulary = tokens.read_vocabulary(tokens.default_vocabulary(FILE_VOCABULARY))
    wavelet.write_token_files(read_documents(spark, folder), path, vocabulary, FILE_END)
    return wavelet.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, with the question."""
    return decontamination.find_benchmark_passages(read_documents(spark, folder), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned without the third of labels that is held out."""
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    grammar = toxicity.learn_grammar(docs, read_table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, grammar).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with personal data and secrets replaced by surrogates."""
    return pii.replace_personal_data(read_documents(spark, folder), SURROGATE_KEY).withColumn("n_entities", F.size("kinds"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without any passage of 200 bytes that occurs twice."""
    done = repeats.remove_repeats(read_documents(spark, folder), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.first)
    return done.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
