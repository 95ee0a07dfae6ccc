"""The operators applied to stored tables, with the parameters used in production.

Each function reads Parquet tables below ``data_dir`` whole and returns one row
per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecraft.llm import (
    chat,
    class_model,
    decontamination,
    jaccard_join,
    language,
    line_index,
    mixing,
    passages,
    quality_classifier,
    quality_rules,
    resampling,
    token_counts,
    whitening,
)
from quotecraft.session import scratch_dir
from quotecraft.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word windows of benchmark items, with a digest of the items."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    found = decontamination.find_benchmark_text(docs, items, window=10)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_count_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 1024 tokens.

    The tokenizer file is read on the driver from ``tokenizer_dir``, by default
    the folder in the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        counts = token_counts.count_tokens(read_table(spark, data_dir, "documents"), f.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of each document, and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, data_dir, "documents")).drop("frequent_lines")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 150% of all words takes from each document; sources weigh 3, 1, 2 in turn."""
    mix = mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)
    taken = mix.pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return mix.sizes.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the texts under the loss mask, read back from the formatted conversations."""
    talks = chat.format_conversations(turns).withColumn("back", chat.parse(F.col("formatted")))
    told = F.transform("back", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    talks = talks.withColumn("loss", F.array_join(chat.texts_under_loss(F.col("formatted"), F.col("loss_spans")), ""))
    return talks.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from three quarters of the labels; good from 0.7."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = "crc32(cast(cast(doc_id as string) as binary)) % 4 = 2"
    scores = quality_classifier.score_quality(docs, labels, learn=f"not ({held_out})")
    return scores.select(
        "doc_id", F.expr(held_out).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each web page, with letter statistics from the documents whose language is known."""
    return language.identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))


def document_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a class model of six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 7 = 2")
    model, rare = class_model.fit_class_model(docs.where(~held_out))
    return class_model.score_texts(docs, model, rare).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"), "base_score", "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=5, percent=75)


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with an earlier one."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"), min_words=50, min_identity=0.75)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of each embedding, one row per component."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=8)


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of each document without the lines that ten or more documents hold."""
    docs = read_table(spark, data_dir, "documents")
    index = line_index.LineIndex(spark, scratch_dir(spark, "line_index"), min_documents=10, min_chars=1)
    index.add(docs)
    return index.clean(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw of 5% of the documents of 20 words or more, in favour of those that read like the benchmark."""
    docs, items = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    return resampling.resample(docs, items, percent=5, min_words=20, buckets=10_000, seed=42)
