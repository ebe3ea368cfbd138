"""Turn raw documents into packed training sequences.

Stages run in the order of ``STAGES``.  Each takes the session, the documents
that the stage before kept and the folder of the source tables; its result is
written as Parquet and read again for the next.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.llm import language_id, near_duplicates, packing, secret_scan, source_mixing
from plandesk.llm.frames import free_name, read
from plandesk.sources.workspace import new_location


#: From this score on, a predicted language counts more than the given label.
SURE = 0.95


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in no language, and name the language of the others.

    A given label stays only where the prediction is not sure.
    """
    model = language_id.train(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = free_name(docs, "_found")
    # A deterministic function would be run again for the filter below.
    predict = language_id.predictor(docs, model).asNondeterministic()
    docs = docs.withColumn(found, predict("text"))
    known = docs.where(F.col(found)["lang"] != language_id.UNKNOWN)
    predicted = F.col(found)["lang"]
    sure = F.when(F.col(found)["score"] >= SURE, predicted)
    return known.withColumn("lang", F.coalesce(sure, "lang", predicted)).drop(found)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_duplicates.without_duplicates(docs, "doc_id", "text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by a mask."""
    spans = free_name(docs, "_spans")
    masked = secret_scan.scan(docs, F.col("text"), spans)
    masked = masked.withColumn("text", secret_scan.redact(F.col("text"), F.col(spans)))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).drop(spans)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents until sources weigh 5, 2, 1 in turn."""
    weights = source_mixing.repeating_weights(docs, (5, 2, 1))
    size = source_mixing.word_count(F.col("text"))
    name = free_name(docs, "mix")
    mix = source_mixing.plan_mix(docs, weights, size, [F.col("doc_id"), F.col("text")], name=name)
    copies = F.round(F.try_divide(F.col(name)["taken"], F.col(name)["size"])).cast("int")
    turn = free_name(mix, "_turn")
    taken = mix.where(copies > 0).withColumn(turn, F.explode(F.sequence(F.lit(1), copies)))
    return taken.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in training sequences."""
    return packing.pack(docs, F.col("doc_id"), F.col("text"))


STAGES = [
    ("language ID", identify_languages),
    ("near duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents under ``sf_dir`` that the stages keep."""
    docs = read(spark, sf_dir, "documents")
    folder = new_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
