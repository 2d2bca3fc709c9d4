"""Queries over a folder of Parquet tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listwise.llm.clustering import cluster_vectors
from listwise.llm.decontamination import find_leaks
from listwise.llm.language_id import predict_languages
from listwise.llm.language_model import score_documents
from listwise.llm.line_dedup import dedup_lines
from listwise.llm.manifest import folded, leaf_digest, siblings, with_witnesses
from listwise.llm.packing import pack_documents
from listwise.llm.quality import quality_scores
from listwise.llm.sampling import fold
from listwise.llm.simhash import near_duplicates
from listwise.llm.substring_dedup import drop_repeated_passages
from listwise.llm.text import tokenizer_file
from listwise.llm.vector_search import top_products


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a digest of its ids."""
    packed = pack_documents(_table(spark, source, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length",
                         F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def simhash_components(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(_table(spark, source, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    held_out = fold(F.col("doc_id")) == 0
    labels = _table(spark, source, "labels").where(~held_out)
    return (quality_scores(_table(spark, source, "documents"), labels)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    held_out = fold(F.col("doc_id")) == 0
    docs = _table(spark, source, "documents")
    return (predict_languages(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items inside documents, also with other numbers, names or units."""
    return find_leaks(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Text of every document without the lines that earlier documents hold."""
    return (dedup_lines(_table(spark, source, "documents"))
            .select("doc_id", "text", "dropped_lines"))


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with all others."""
    embeddings = _table(spark, source, "embeddings")
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)
                       | (F.abs(x) == float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    return top_products(embeddings.where(usable).select("vec_id", vector.alias("vector")),
                        F.col("vec_id") % 20 == 0)


def document_likelihoods(spark: SparkSession, source: str) -> DataFrame:
    """Log-likelihood of every document, learned from those outside the held-out fold."""
    held_out = fold(F.col("doc_id")) == 1
    scored = score_documents(_table(spark, source, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def distinct_passages(spark: SparkSession, source: str) -> DataFrame:
    """Word counts and a digest of every document without passages of 20 words that repeat earlier text."""
    found = drop_repeated_passages(_table(spark, source, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_manifest(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document up to the root of all, checked against copies.

    Every other document's copy has lost its line breaks; its witness must then
    lead to another root.
    """
    docs = _table(spark, source, "documents")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    fields = [docs[name] for name in ("doc_id", "source", "lang", "n_chars")]
    copy = F.when(changed, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, docs["text"]).alias("leaf"),
                         leaf_digest(*fields, copy).alias("copied_leaf"))
    found = with_witnesses(leaves, "source", "doc_id", "leaf")
    return (found.withColumn("folded_root", folded(F.col("copied_leaf"), F.col("witness")))
            .select("doc_id", "leaf", "subroot", "root",
                    F.sha2(siblings(F.col("witness")), 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def vector_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster of every embedding of 64 numbers, by ten rounds from eight vectors drawn by hash."""
    number = F.col("embedding")
    usable = (F.size(number) == 64) & ~F.exists(number, lambda x: x.isNull() | F.isnan(x)
                                                | (F.abs(x) == float("inf")))
    vectors = (_table(spark, source, "embeddings").where(usable)
               .select("vec_id", F.transform(number, lambda x: F.floor(x.cast("double") * 1024)).alias("vector")))
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    starts = [row["vector"] for row in vectors.orderBy(drawn, "vec_id").limit(8).collect()]
    found, centroids = cluster_vectors(vectors, starts)
    clusters = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids)],
                                     "cluster int, numbers string")
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    inertia = found.agg(F.sum("distance").alias("inertia"))
    totals = (clusters.join(sums, "cluster").crossJoin(F.broadcast(inertia))
              .select("cluster", "cluster_inertia", "inertia", F.sha2("numbers", 256).alias("centroid_sha256")))
    return (found.join(F.broadcast(totals), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
