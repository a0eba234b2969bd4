"""Prepares a document table for training: five stages, each on what the last one kept.

1. language: documents without a recognisable language go;
2. near duplicates: of each group the document with the smallest id stays;
3. benchmark: documents that repeat benchmark passages go;
4. secrets: credentials that look live are masked in the texts;
5. tokens: texts become token ids.

Each stage is written as Parquet and read back, so a lost executor repeats one stage at most.
A stage takes (spark, docs, folder of the tables) and returns the columns it was given, except
for the last one, which returns doc_id, n_tokens, ids and decoded.  NULL texts have no language
and go in the first stage; rows are judged one by one, also where they repeat an id or have
none; empty tables pass through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm import bpe, language, near_texts, passages, secrets
from tunestar.llm.common import broadcast_if_small, stored, table
from tunestar.llm.queries import tokenizer_folder


ROW = "_row number of the stage"  # no column of a document table has this name


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, stored so that it never changes."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def keep_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; without labels, all with letters."""
    return docs.where(language.recognised(docs, language.vocabulary(f"{tokenizer_folder()}/piece_bpe_32k.model")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each group of near-duplicates, and all rows without a group.

    The row with the smallest id stays; rows without an id come last.
    """
    rows = numbered(docs)
    found = near_texts.near_duplicates(rows, id_col=ROW).select(ROW, "component_id")
    found = stored(found.join(rows.select(ROW, "doc_id"), ROW), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW))[ROW]
    groups = found.groupBy("component_id").agg(first.alias("_first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = broadcast_if_small(stored(groups.select("component_id", "_first"), "firsts"))
    gone = stored(found.join(groups, "component_id").where(F.col(ROW) != F.col("_first")).select(F.col(ROW).alias("_gone")), "repeats")
    return rows.join(broadcast_if_small(gone), F.col(ROW) == F.col("_gone"), "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no run of ten words with a benchmark item."""
    return passages.without_passages(docs, table(spark, root, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with credentials that stay with few owners masked."""
    rows = numbered(docs)
    live = F.filter("spans", lambda s: s["live"])
    found = secrets.find_secrets(rows, id_col=ROW).select(F.col(ROW).alias("_found"), F.transform(
        live, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("_live")).where(F.size("_live") > 0)
    joined = rows.join(broadcast_if_small(stored(found, "live")), F.col(ROW) == F.col("_found"), "left")
    text = F.when(F.col("_live").isNotNull(), secrets.redacted(F.col("text"), F.col("_live"))).otherwise(F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else c for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, and the text they decode to."""
    return bpe.encode_documents(docs, bpe.load(spark, f"{tokenizer_folder()}/word_bpe_49k.json"))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
