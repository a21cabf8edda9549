"""Jobs of the character-network study: lengths, vocabulary, encoding, training, scoring.

Rows: the clean labelled training rows are split 80/20 (train/test) per class,
and train again 80/20 (network train/validation), giving 64/16/20. The
sequence length and vocabulary come from the network training rows only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hookline.operators import charnet, metrics, sequences, splits
from hookline.plans.urls import clean_labeled
from hookline.session import scratch_path
from hookline.sources.tables import tables_mark

SEED = 42
NETWORKS = ["cnn", "cnn_lstm"]
NETWORK_MODELS = {"char_cnn": "cnn", "char_cnn_lstm": "cnn_lstm"}


def network_splits(spark: SparkSession, tables: str, seed: int = SEED) -> DataFrame:
    """Clean rows with ``part`` in net_train, validation, test (training rows) or evaluation."""
    clean = clean_labeled(spark, tables)
    training = clean.filter(F.col("dataset") == "training")
    first = splits.stratified_split(training, seed=seed)
    second = splits.stratified_split(first.filter(F.col("split") == "train").drop("split"), seed=seed, out_col="split2")
    train_part = second.select(
        "line_no", "url", "label", "dataset",
        F.when(F.col("split2") == "test", F.lit("validation")).otherwise(F.lit("net_train")).alias("part"),
    )
    test_part = first.filter(F.col("split") == "test").select("line_no", "url", "label", "dataset", F.lit("test").alias("part"))
    evaluation = clean.filter(F.col("dataset") == "evaluation").select(
        "line_no", "url", "label", "dataset", F.lit("evaluation").alias("part")
    )
    return train_part.unionByName(test_part).unionByName(evaluation)


@dataclass
class Encoded:
    rows: DataFrame
    vocabulary: DataFrame
    seq_len: int
    vocab_size: int


# By application, so that a new session never gets the tables of a stopped one.
_ENCODED: dict[tuple[str, str], Encoded] = {}
_TRAINED: dict[tuple[str, str, str], tuple[str, list[dict], int]] = {}


def encoded(spark: SparkSession, tables: str) -> Encoded:
    key = (spark.sparkContext.applicationId, tables_mark(spark, tables))
    if key in _ENCODED:
        return _ENCODED[key]
    rows = network_splits(spark, tables).checkpoint()
    net_train = rows.filter(F.col("part") == "net_train")
    seq_len = int(sequences.sequence_length(net_train).collect()[0]["seq_len"])
    vocab = sequences.char_vocabulary(net_train).checkpoint()
    vocab_size = int(vocab.agg(F.max("id")).collect()[0][0] or 1) + 1
    enc = sequences.encode_chars(rows, vocab, seq_len).checkpoint()
    result = Encoded(enc, vocab, seq_len, vocab_size)
    _ENCODED[key] = result
    return result


def sequence_length(spark: SparkSession, tables: str) -> DataFrame:
    rows = network_splits(spark, tables).filter(F.col("part") == "net_train")
    return sequences.sequence_length(rows)


def char_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    rows = network_splits(spark, tables).filter(F.col("part") == "net_train")
    return sequences.char_vocabulary(rows).select("ch", F.col("occurrences").cast("long"), "id")


def encode_chars(spark: SparkSession, tables: str) -> DataFrame:
    """Every clean labelled row encoded with the network vocabulary and length."""
    e = encoded(spark, tables)
    return e.rows.select("line_no", "ids")


def trained(spark: SparkSession, tables: str, kind: str) -> tuple[str, list[dict], int]:
    """Train (once per run) and save a network; returns (weights path, history, best epoch)."""
    key = (spark.sparkContext.applicationId, tables_mark(spark, tables), kind)
    if key in _TRAINED:
        return _TRAINED[key]
    e = encoded(spark, tables)
    result = charnet.train(
        kind, e.rows.filter(F.col("part") == "net_train"), e.rows.filter(F.col("part") == "validation"), e.vocab_size, seed=SEED
    )
    path = scratch_path(spark, f"weights_{kind}")
    charnet.save_weights(spark, result.weights, path)
    _TRAINED[key] = (path, result.history, result.best_epoch)
    return _TRAINED[key]


def train_all(spark: SparkSession, tables: str) -> list[tuple[str, list[dict], int]]:
    """All networks, trained side by side since each keeps only one core busy."""
    encoded(spark, tables)  # both read it
    with ThreadPoolExecutor(len(NETWORKS)) as pool:
        return list(pool.map(lambda kind: trained(spark, tables, kind), NETWORKS))


def scores(spark: SparkSession, tables: str, kind: str, *parts: str) -> DataFrame:
    """A trained network's predictions for the rows of some parts of ``network_splits``."""
    path, _, _ = trained(spark, tables, kind)
    weights = charnet.load_weights(spark, path)
    rows = encoded(spark, tables).rows.filter(F.col("part").isin(*parts))
    return charnet.predict(weights, kind, rows)


def fit_char_cnn(spark: SparkSession, tables: str) -> DataFrame:
    return scores(spark, tables, "cnn", "test")


def fit_char_cnn_lstm(spark: SparkSession, tables: str) -> DataFrame:
    return scores(spark, tables, "cnn_lstm", "test")


def training_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per network and epoch: training and validation loss and accuracy, and the best epoch."""
    out = []
    for kind, (_, history, best) in zip(NETWORKS, train_all(spark, tables)):
        for h in history:
            out.append((kind, h["epoch"], h["loss"], h["accuracy"], h["val_loss"], h["val_accuracy"], h["epoch"] == best))
    schema = "model string, epoch int, loss double, accuracy double, val_loss double, val_accuracy double, best boolean"
    return spark.createDataFrame(out, schema)


def char_network_study(spark: SparkSession, tables: str) -> DataFrame:
    """Both networks on the test and evaluation rows: rows, accuracy and phishing ROC area."""
    train_all(spark, tables)
    truth = encoded(spark, tables).rows.select("line_no", F.col("part").alias("set"), F.col("label").alias("true_label"))
    path = scratch_path(spark, "network-scores")  # the metrics read the scores several times
    for kind in NETWORKS:
        scored = scores(spark, tables, kind, "test", "evaluation").join(truth, "line_no")
        scored.select(
            F.lit(kind).alias("model"), "set", "true_label", F.col("prediction").alias("pred_label"), "phishing_score"
        ).write.mode("append").parquet(path)
    scored = spark.read.parquet(path)
    return metrics.model_scores(scored, ["model", "set"]).select("model", "set", F.col("rows").cast("long"), "accuracy", "auc")
