"""Each operator over the tables of a data folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segscope.llm import (
    bpe,
    centroid_clusters,
    decontamination,
    language_id,
    line_dedup,
    quality_rules,
    repeats,
    samples,
    simhash,
    text_quality,
    token_counts,
    toxicity,
)
from segscope.llm.storage import checkpoint_folder, stored

VOCABULARY = "byte_bpe_50k.json"
BASE_WORDS, BASE_REPEATS = 20, 30


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _fold(id_col: str, folds: int):
    """Which of ``folds`` equal parts a row belongs to, for learning on some and testing on another."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, with where and how many words match."""
    return decontamination.find_overlaps(table(spark, root, "documents"), table(spark, root, "benchmark"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents and digests of their ids and of the text decoded from them."""
    encoded = bpe.encode(table(spark, root, "documents"), vocabulary())
    decoded = bpe.decode(encoded, vocabulary())
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version.

    Documents are committed as counted by their characters first, as a loader knows them at once,
    and revised when the tokenizer has counted them; a repeated commit of the first batch changes nothing.
    """
    docs = table(spark, root, "documents")
    version = F.lit(VOCABULARY.removesuffix(".json")).alias("tokenizer_version")
    # What totals need travels through the tokenizer beside each text, so every row counts once, whatever its id.
    texts = docs.select(F.struct("source", "lang", F.char_length("text").alias("n")).alias("of"), "text")
    counted = stored(bpe.encode(texts, vocabulary(), id_col="of").select("of.*", "n_tokens"))
    estimated = counted.select("source", "lang", version, F.coalesce(F.floor(F.col("n") / 4), F.lit(0)).alias("n_tokens"))
    exact = counted.select("source", "lang", version, "n_tokens")
    folder = f"{checkpoint_folder(spark).rstrip('/')}/token-totals-{os.urandom(8).hex()}"
    token_counts.commit(token_counts.inserts(estimated), folder, "load")
    token_counts.commit(token_counts.revisions(estimated, exact), folder, "count")
    token_counts.commit(token_counts.inserts(estimated), folder, "load")
    return token_counts.totals(spark, folder)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of all documents; a third of them, marked held_out, is not learned from."""
    docs = table(spark, root, "documents").withColumn("held_out", _fold("doc_id", 3) == 1)
    found = language_id.identify(docs, language_id.fit(docs.where("not held_out")))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of all documents and the group of near duplicates each belongs to."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle_words=3, max_distance=2)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of all documents without byte strings that occur more than once, as counts and a digest."""
    return repeats.remove_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents; a fifth of them, marked held_out, is not learned from."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = toxicity.fit(samples.labelled_texts(docs, labels.where(_fold("doc_id", 5) != 0), "toxic"))
    scored = toxicity.score(docs.select("doc_id", "text", (_fold("doc_id", 5) == 0).alias("held_out")), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents; a third of them, marked held_out, is not learned from."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = text_quality.fit(samples.labelled_texts(docs, labels.where(_fold("doc_id", 3) != 1), "quality"))
    scored = text_quality.score(docs.select("doc_id", "text", (_fold("doc_id", 3) == 1).alias("held_out")), model)
    return scored.select("doc_id", "held_out", F.col("text_quality").alias("score"), (F.col("text_quality") >= 0.5).cast("int").alias("predicted"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that are similar to earlier ones."""
    return line_dedup.remove_repeated_lines(table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of all documents and whether fixed limits and the learned rules keep them."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    judged = quality_rules.apply_rules(quality_rules.statistics(docs), quality_rules.fit_rules(docs, labels))
    failed = (F.col("n_words") < BASE_WORDS) | (100 * F.col("n_repeat_words") > BASE_REPEATS * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("rule").isNull()).alias("kept"), "rule",
    )


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every usable embedding, with distances and a digest of the cluster's centroid."""
    found = centroid_clusters.cluster_vectors(table(spark, root, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))
