"""Prepares a training corpus: filters, deduplicates, decontaminates, mixes and tokenizes documents.

Each stage takes ``(spark, docs, data_dir)`` and returns a table; its rows, written and
read again, are the next stage's documents.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bullpen.llm.decontamination import HIT_TYPES, find_benchmark
from bullpen.llm.mixing import mix_sources
from bullpen.llm.quality import is_held_out, score_quality, train_quality_model
from bullpen.llm.queries import TOKENIZER, is_contaminated, token_digests
from bullpen.llm.similarity_join import similar_documents
from bullpen.llm.token_records import read_token_records, write_token_records
from bullpen.llm.tokenizing import tokenizer_file
from bullpen.session import fresh_subdir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier rates at least as likely good as bad."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~is_held_out(F.col("doc_id")))
    scored = score_quality(docs, train_quality_model(docs, labels), "_score")
    return scored.where("_score >= 0.5").drop("_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; all documents without near copies.

    Ids may be missing or repeated, so rows are told apart by a number that is written with them.
    """
    folder = fresh_subdir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(folder)
    numbered = spark.read.parquet(folder)
    groups = similar_documents(numbered, id_column="_row").select(F.col("doc_id").alias("_row"), "component_id")
    smallest = F.min_by("_row", F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_row")
    kept = groups.join(numbered.select("_row", "doc_id"), "_row").groupBy("component_id").agg(smallest)
    return numbered.join(kept, "_row", "left_semi").drop("_row")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = find_benchmark(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.where(~is_contaminated()).drop(*HIT_TYPES)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, laid down in the order that mixes their sources to the target weights."""
    place = ["mix_slot", "mix_row"]
    # The texts part documents without an id, or with the same one.
    return mix_sources(docs, ["doc_id", "text"]).repartitionByRange(*place).sortWithinPartitions(*place).drop(*place)


def _as_laid_down(docs: DataFrame) -> list[Column]:
    """The order of the rows in the files that they come from, or in the table if it has none."""
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return [F.monotonically_increasing_id()]
    # The number in a file's name has five digits or more, so a longer name comes later.
    name = F.col("_metadata.file_name")
    return [F.length(name), name, F.col("_metadata.row_index")]


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token records of all documents in their mixed order; place and checksum of each as read back."""
    folder = fresh_subdir(spark, "corpus-tokens")
    write_token_records(docs, folder, tokenizer_file(TOKENIZER), _as_laid_down(docs))
    return token_digests(read_token_records(spark, folder))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_to_weights),
    ("token records", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each but the last is written to the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        folder = fresh_subdir(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, data_dir)
