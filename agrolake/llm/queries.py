"""The corpus operators applied to the tables of one folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolake.llm import (
    attention_scoring, exact_dedup, line_dedup, mixing, packing, personal_data, quality, repeats, sharding,
    simhash_dedup, vector_search,
)
from agrolake.llm.common import read_documents


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one of its equal texts that stays, the largest doc_id."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return (exact_dedup.mark_duplicates(docs, keep="largest")
            .select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, sources weighing 5, 2, 1."""
    docs = read_documents(spark, tables_dir).select("doc_id", "source", "text")
    return (mixing.mix(docs)
            .select("row.doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).alias("taken")))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, tables_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (sharding.assign_shards(docs, shards=24)
            .select("row.*", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and its group at three bits or fewer."""
    groups = simhash_dedup.mark_near_duplicates(read_documents(spark, tables_dir), shingle=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token pieces placed in as few sequences of 2,048 tokens as best-fit finds."""
    return (packing.packed_documents(read_documents(spark, tables_dir), max_tokens=2048)
            .withColumnRenamed("id", "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of low quality, and whether the corpus keeps it."""
    docs = read_documents(spark, tables_dir)
    low = quality.score(docs, quality.train(docs))
    return docs.select("doc_id", low.alias("low_quality")).withColumn("kept", F.col("low_quality") < 0.5)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, against all others."""
    return vector_search.top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("id") % 50 == 0)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur more than once."""
    return (repeats.remove_repeats(read_documents(spark, tables_dir), length=400)
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of three or more lines, or of over 50 words, that occur earlier."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return (line_dedup.drop_repeated_lines(docs, min_lines=3, long_words=50)
            .select("row.doc_id", "n_lines", "n_removed", "kept_text"))


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under word counts and under the attention model.

    Documents whose crc32 of the doc_id as text leaves 2 when divided by 7 are held out.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = attention_scoring.score_texts(read_documents(spark, tables_dir).select("doc_id", "text"), ~held_out)
    return (scored.withColumnRenamed("id", "doc_id").withColumn("held_out", held_out)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers.

    The counts and ``base_sha256`` cover values in full form, ``spans`` also loose ones.
    """
    docs = read_documents(spark, tables_dir)
    found = docs.select("doc_id", personal_data.spans(F.col("text"), personal_data.fit(docs)).alias("found"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["full_form"])
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
