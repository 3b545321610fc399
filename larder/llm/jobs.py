"""Corpus jobs: each takes a session and the folder of the source tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import archives, centroids, decontamination, embedding_links, infilling, language, line_templates, ngram_join, pieces, repeated_spans, suffix_dedup, token_counts, toxicity
from larder.session import new_run_folder

HELD_OUT = "coalesce(pmod(crc32(cast(cast(doc_id as string) as binary)), 3) = 1, false)"


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Give every document its group of near copies: five-word shingles, Jaccard similarity of 0.75 or more."""
    found = ngram_join.near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words of every document that lie in passages of ten benchmark words, and the items they come from."""
    found = decontamination.find_passages(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language with models of the labelled documents that are not held out."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = language.fit(documents.where(f"not {HELD_OUT}"))
    found = language.identify(documents.select("doc_id", "text"), model)
    return found.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score", "bits_per_byte")


def token_totals(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Count the word pieces of every document; the vocabulary is a tokenizer JSON file with word-end marks."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts.count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), token_counts.read_vocabulary(path))


def linked_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings of one label by cosine similarity of 0.98 or more and mark the one to keep."""
    found = embedding_links.near_duplicate_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page, repeated payloads as revisits, and report what the archives hold when read back."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet").select(
        F.col("page_id").alias("id"), F.col("url").alias("uri"), F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    )
    name = lambda column: F.concat(F.lit("urn:page:"), column)
    folder = new_run_folder(spark, "pages-warc")
    archives.write_archives(archives.first_copies(pages).select(name("id").alias("record_id"), "uri", "payload", name("refers_to").alias("refers_to")), folder)
    records = archives.read_archives(spark, folder)
    page = lambda column: F.substring_index(column, ":", -1).cast("long")
    return records.select(
        page("record_id").alias("page_id"), F.col("payload_length").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents; returns doc_id, the remaining text and how many went."""
    return line_templates.drop_recurring_lines(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))


def piece_model(path: str | None = None) -> pieces.Pieces:
    """The pieces of a SentencePiece model file, by default the 32,000 piece model in TOKENIZER_DIR."""
    return pieces.read_pieces(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, source_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document into piece ids, decode them, and tell whether the text came back exactly."""
    known = piece_model(model)
    encoded = pieces.encode(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"), known)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return pieces.decode(encoded, known).select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", exact.alias("exact"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 20 words and more that occurred earlier in the corpus; returns counts and a hash of what is left."""
    found = repeated_spans.drop_repeated_spans(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove every byte in a 200-byte string that the corpus holds elsewhere too; returns counts and a hash of the rest."""
    found = suffix_dedup.drop_repeated_strings(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document's toxicity after undoing disguised spellings; labels of held-out documents are never read."""
    held_out = "coalesce(pmod(crc32(cast(cast(doc_id as string) as binary)), 5) = 0, false)"
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(f"not {held_out}").select("doc_id", "toxic")
    found = toxicity.score(documents, toxicity.fit(documents, documents.join(labels, "doc_id")))
    return found.select("doc_id", F.expr(held_out).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "restored_words")


def infilling_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Make a fill-in-the-middle example of every document; returns cuts and hashes of the example and of the text rebuilt from it."""
    made = infilling.fill_in_middle(spark.read.parquet(f"{source_dir}/documents.parquet"))
    restored = infilling.restored_text(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256")
    )


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster all embeddings around eight centroids; inertia is the sum of squared distances, of a cluster and in all."""
    found = centroids.cluster_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet")).checkpoint()
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"), F.first("centroid").alias("centroid"))
    inertia = inertia.join(found.agg(F.sum("distance").alias("inertia"))).select(
        "cluster", "cluster_inertia", "inertia", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256")
    )
    return found.drop("centroid").join(F.broadcast(inertia), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
