"""The corpus operators applied to a folder of tables, one result row for each document or vector.

Operators return texts, spans and ids; these queries add digests of them, so results stay
small and comparable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import (bpe, exact_texts, language, licenses, near_texts, near_vectors, ngrams, passages, repeats, resampling,
                          secrets, toxicity)
from tunestar.llm.common import fold, table

HELD_OUT = 1  # the remainder of the id's checksum that marks held-out documents


def tokenizer_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Near-identical vectors of one label: links and group of each; one of a group is kept."""
    found = near_vectors.near_vectors(table(spark, root, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat passages of benchmark items, and of which items."""
    found = passages.find_passages(table(spark, root, "documents"), table(spark, root, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from the labelled ones that are not held out."""
    docs = table(spark, root, "documents")
    model = language.train(docs.where(fold("doc_id", 3) != HELD_OUT),
                           language.vocabulary(f"{tokenizer_folder()}/piece_bpe_32k.model"))
    return (docs.select("doc_id", (fold("doc_id", 3) == HELD_OUT).alias("held_out"), language.language(F.col("text"), model).alias("l"))
            .select("doc_id", "held_out", "l.*"))


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of their decoded text."""
    found = bpe.encode_documents(table(spark, root, "documents"), bpe.load(spark, f"{tokenizer_folder()}/word_bpe_49k.json"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for each document, learned from labelled ones that are not held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    model = toxicity.train(docs, labels.where(fold("doc_id", 3) != HELD_OUT))
    scored = docs.select("doc_id", (fold("doc_id", 3) == HELD_OUT).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents; the one with the smallest id is kept."""
    found = near_texts.near_duplicates(table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of each document; the score is the surest detection's."""
    found = licenses.scan_licenses(table(spark, root, "documents"))
    base = F.array_sort(F.array_distinct(F.col("phrases.label")))
    labels = F.array_sort(F.array_union(base, F.col("detections.label")))
    sure = F.greatest(F.coalesce(F.array_max("detections.sure"), F.lit(0.0)), F.when(F.size("phrases") > 0, 0.5).otherwise(0.0))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min("phrases.start").cast("long").alias("first_word"), F.array_max("phrases.start").cast("long").alias("last_word"),
                        F.array_join(base, ",").alias("base_labels"), F.array_join(labels, ",").alias("labels"), sure.alias("score"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials of each document: counts, places, and how many look live."""
    found = secrets.find_secrets(table(spark, root, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(test):
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(kind):
        return number(lambda s: s["kind"] == kind)
    return found.select("doc_id", *[of_kind(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(joined(F.filter("spans", lambda s: s["rank"] < secrets.BASE_KINDS)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"), number(lambda s: s["live"]).alias("n_live"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model score of each document, learned from those that are not held out."""
    held_out = fold("doc_id", 5) == HELD_OUT
    found = ngrams.score_texts(table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that earlier documents have too, and a digest of the rest."""
    found = repeats.remove_repeats(table(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def exact_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are equal but for white space; the longest original is kept."""
    found = exact_texts.exact_copies(table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
