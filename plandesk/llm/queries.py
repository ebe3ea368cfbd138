"""The corpus operators applied to the whole tables under a root folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plandesk.llm import (
    alignment,
    exact_topk,
    html_text,
    kd_sharding,
    language_id,
    license_scan,
    near_duplicates,
    nearest_neighbours,
    packing,
    personal_data,
    secret_scan,
    source_mixing,
)
from plandesk.llm.frames import number_rows, read
from plandesk.llm.vectors import finite_vectors


def highest_products(spark: SparkSession, root: str) -> DataFrame:
    """The 20 embeddings of highest product with every twentieth one, in steps of 1/64."""
    rows = finite_vectors(read(spark, root, "embeddings"), "vec_id", "embedding").withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double"))
    )
    top = exact_topk.top_inner_products(rows, rows.where("id % 20 = 0"), 20)
    return top.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    known = docs.where(~held_out).select(F.col("doc_id").alias("id"), "text", "lang")
    predict = language_id.predictor(docs, language_id.train(known))
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score")
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts by known format, and all spans."""
    docs = secret_scan.scan(read(spark, root, "documents").select("doc_id", "text"), F.col("text"))
    kinds = F.array(*[F.lit(kind) for kind in secret_scan.KINDS])

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
        )

    known = listed(F.filter("secrets", lambda s: s["kind"] < 3))
    return docs.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(known, 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that a document is, or names in a line of its own."""
    docs = read(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    found = license_scan.find_licenses(docs, license_scan.known_licenses(spark))
    return found.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix weighing sources 5, 2, 1 in turn takes of every document."""
    docs = read(spark, root, "documents")
    weights = source_mixing.repeating_weights(docs, (5, 2, 1))
    size = source_mixing.word_count(F.col("text"))
    mix = source_mixing.plan_mix(docs, weights, size, [F.col("doc_id"), F.col("text")])
    return mix.select("doc_id", "mix.*")


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to."""
    docs = read(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    classes = near_duplicates.duplicate_classes(docs)
    return classes.select(F.col("id").alias("doc_id"), "class_id")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings nearest to every fiftieth one by cosine."""
    rows = finite_vectors(read(spark, root, "embeddings"), "vec_id", "embedding")
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    near = nearest_neighbours.nearest_by_cosine(rows, rows.where("id % 50 = 0"), 5)
    return near.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of near equal bytes, with every document's place in its shard."""
    text = F.encode("text", "UTF-8")
    docs = read(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
        "source",
        "lang",
    )
    docs = kd_sharding.with_rank(docs, "source", "source_rank")
    docs = kd_sharding.with_rank(docs, "lang", "lang_rank")
    dimensions = [F.col("source_rank"), F.col("lang_rank"), F.log("size")]
    shards = kd_sharding.shard_by_kd_tree(docs, dimensions, F.col("size"), F.col("text_hash"), shards=8)
    numbered = number_rows(shards, "shard", [F.col("doc_id"), F.col("text_hash")], "slot")
    return numbered.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    pages = html_text.extract(read(spark, root, "pages"), F.col("html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into sequences of at most 1024 tokens."""
    packed = packing.pack(read(spark, root, "documents"), F.col("doc_id"), F.col("text"))
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by strict format, and all spans."""
    docs = read(spark, root, "documents")
    found = personal_data.judge_candidates(docs.select("doc_id", personal_data.candidates("text").alias("spans")))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    strict = F.filter("spans", lambda s: s["kind"].isin(*personal_data.STRICT))
    counts = [
        F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
        for kind in personal_data.STRICT
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of two vocabularies aligned over every document, their links weighed corpus-wide."""
    docs = read(spark, root, "documents").select(F.col("doc_id").alias("id"), "text")
    groups = alignment.align(docs)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    weighed = alignment.link_counts(groups.withColumn("groups", digest))
    return weighed.select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"),
    )
