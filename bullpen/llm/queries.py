"""Corpus operators applied to whole tables with production parameters.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bullpen.llm.centroids import cluster_vectors
from bullpen.llm.chat import canonical_turns, format_chats, parse_chats
from bullpen.llm.decontamination import find_benchmark
from bullpen.llm.mixing import mix_sources
from bullpen.llm.nearest import nearest_neighbours
from bullpen.llm.personal_data import find_personal_data, train_span_model
from bullpen.llm.quality import is_held_out, score_quality, train_quality_model
from bullpen.llm.ranked_search import search_ranked
from bullpen.llm.resharding import reshard
from bullpen.llm.similarity_join import similar_documents
from bullpen.llm.token_counts import count_tokens
from bullpen.llm.token_records import read_token_records, write_token_records
from bullpen.llm.tokenizing import tokenizer_file
from bullpen.llm.warc import assemble_captures, read_records, write_captures
from bullpen.session import fresh_subdir

TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SHARDS = 8


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links of similarity 0.75 between their sets of five-word runs."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than the model's context."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = count_tokens(docs, tokenizer_file(TOKENIZER), CONTEXT_TOKENS)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records in order of their ids; place and checksum of each as read back."""
    folder = fresh_subdir(spark, "token-records")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_token_records(docs, folder, tokenizer_file(TOKENIZER), [F.col("doc_id")])
    return token_digests(read_token_records(spark, folder))


def token_digests(records: DataFrame) -> DataFrame:
    """Number of ids and their checksum in place of the ids."""
    return records.select(
        "doc_id", "start", (F.length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def chat_digests(rows: DataFrame) -> DataFrame:
    """Format conversations and describe what reading the formatted text back gives."""
    parsed = parse_chats(format_chats(canonical_turns(rows, "conv_id")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def resharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents moved from the shards that their files make up to eight shards of equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "_metadata.file_name")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    moved = reshard(
        docs, fresh_subdir(spark, "shards"), F.pmod(F.crc32(F.col("file_name").cast("binary")), F.lit(SHARDS)),
        SHARDS, size, ["doc_id", "text"])
    return moved.select(
        "doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def is_contaminated() -> Column:
    """Whether benchmark passages make up at least a twentieth of a document's words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, 10)


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every vector around sixteen centroids, and how tight the groups are."""
    folder = fresh_subdir(spark, "clusters")
    found, centroids = cluster_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), folder,
        lambda vec_id: F.sha2(F.concat(F.lit("1:"), vec_id.cast("string")), 256))
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    rows = [(i, ",".join(map(str, centroid))) for i, centroid in enumerate(centroids.tolist())]
    named = spark.createDataFrame(rows, "cluster int, components string")
    # One row per centroid.
    groups = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(named, "cluster")
    everything = found.agg(F.sum("distance").alias("inertia"))
    return found.join(F.broadcast(groups), "cluster").crossJoin(F.broadcast(everything)).select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("components", 256).alias("centroid_sha256"))


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: what patterns find, in number, and all spans with the model's."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train_span_model(docs))
    kinds = F.col("pattern_spans.kind")
    counts = [(F.size("pattern_spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select(
        "doc_id", *counts, F.sha2(span_text("pattern_spans"), 256).alias("base_sha256"), span_text("spans").alias("spans"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return search_ranked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), fresh_subdir(spark, "search"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a corpus that interleaves its sources to their target weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs, ["doc_id"])


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives; payload and kind of each capture as assembled from their records."""
    folder = fresh_subdir(spark, "captures")
    write_captures(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    captures = assemble_captures(read_records(spark, folder)).select(
        "record_id", "record_type", "refers_to", "payload_bytes", "payload_digest",
        F.get("metadata", F.lit(0))["fields"]["page-id"].cast("long").alias("page_id"))
    # Both sides of the join read what the archives gave, without reading those twice.
    captures.write.parquet(f"{folder}/captures")
    captures = spark.read.parquet(f"{folder}/captures")
    originals = captures.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min("page_id").alias("original"), F.min("payload_bytes").alias("original_bytes"))
    return captures.join(originals, "refers_to", "left").select(
        "page_id", F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"), "payload_digest",
        "record_type", F.col("original").alias("refers_to"))
