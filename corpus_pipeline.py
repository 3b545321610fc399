"""The corpus pipeline: from raw documents to token ids for training.

Each stage is a function of (spark, docs, source_dir). Its result is written as Parquet and
read again as the next stage's docs. ``run`` applies all stages to the table documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontamination, jobs, language, line_templates, ngram_join, pieces
from larder.session import new_run_folder

#: Text that costs more bits a byte than this under every language's model is no running text.
MOST_BITS_PER_BYTE = 6.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep documents in one of the languages of the labelled rows; lang becomes the predicted one."""
    model = language.fit(docs.where(f"not {jobs.HELD_OUT}"))
    found = language.identify(docs, model).where(f"lang_pred <> '{language.UNDETERMINED}' and bits_per_byte <= {MOST_BITS_PER_BYTE}")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines whose template recurs across documents, and documents that held nothing else."""
    left = line_templates.drop_recurring_lines(docs)
    filled = (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    return left.where(filled).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = ngram_join.near_duplicate_groups(docs.select("doc_id", "text"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ten benchmark words."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    leaks = decontamination.find_passages(docs, benchmark).where("n_hit > 0").select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace the text by its piece ids."""
    return pieces.encode(docs, jobs.piece_model()).select("doc_id", "lang", "source", F.size("ids").alias("n_pieces"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("boilerplate lines", drop_boilerplate),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("piece ids", encode_texts),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to documents; each result is a Parquet table in the cluster's shared folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
