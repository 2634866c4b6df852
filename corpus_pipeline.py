"""Prepares a document table for language-model training, one stored stage after another.

Each stage takes the documents that the one before it kept. All but the last return the
columns of the document table; the last returns the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import encode_and_decode, ranks_file
from starloom.llm.decontamination import find_benchmark_text
from starloom.llm.jaccard_join import link_similar_texts
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.quality_rules import judge
from starloom.llm.queries import is_contaminated
from starloom.llm.storage import stored, temporary_tables
from starloom.operators.joins import bounded_broadcast

#: Largest list of rejected documents that is broadcast; longer ones are joined by shuffle.
BROADCAST_IDS = 1_000_000


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Documents whose id and text hash are (left_semi) or are not (left_anti) among ``rows``."""
    mark = "_"
    while any(name.lower().startswith(mark) for name in docs.columns):
        mark += "_"
    rows = bounded_broadcast(rows.toDF(f"{mark}id", f"{mark}hash"), BROADCAST_IDS)
    return docs.join(rows, F.col("doc_id").eqNullSafe(F.col(f"{mark}id")) & (F.xxhash64("text") == F.col(f"{mark}hash")), how)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are too short, too repetitive, or beyond a certified cutoff."""
    verdicts = judge(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _matching(docs, stored(verdicts.where("NOT kept").select("doc_id", "text_hash").distinct()), "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops repeated lines, and documents that consist of nothing else."""
    left = remove_repeated_lines(docs)
    return left.where(r"n_removed = 0 OR text RLIKE '[^\\x20\\x09-\\x0D]'").select(*docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones: the one with the smallest id, a NULL id only if all are.

    Documents without words are in no group and all stay. Of repeated rows one stays.
    """
    linked = stored(link_similar_texts(docs).where("group IS NOT NULL").groupBy("group", "doc_id", "text_hash").agg(F.count("*").alias("n")))
    best = linked.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("best"))
    chosen = F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("text_hash") == F.col("best.text_hash"))
    marked = stored(linked.join(best, "group").select("doc_id", "text_hash", "n", chosen.alias("chosen")).where("n > 1 OR NOT chosen"))
    left = _matching(docs, marked.where("NOT chosen").select("doc_id", "text_hash"), "left_anti")
    repeated = marked.where("chosen").select("doc_id", "text_hash")
    if repeated.isEmpty():
        return left
    return _matching(left, repeated, "left_anti").union(_matching(left, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain benchmark text to a notable share."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    mark = "_id"
    while mark in map(str.lower, docs.columns):
        mark = f"_{mark}"
    rejected = stored(found.where(is_contaminated()).select(F.col("doc_id").alias(mark)).distinct())
    return docs.join(bounded_broadcast(rejected, BROADCAST_IDS), F.col("doc_id").eqNullSafe(F.col(mark)), "left_anti")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The packed token ids of every document."""
    return encode_and_decode(docs, ranks_file()).drop("decoded")


STAGES = [
    ("quality rules", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored and read by the next stage.

    What a stage stores for itself is deleted when its result is written.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        with temporary_tables(spark) as keep:
            docs = keep(stage(spark, docs, sf_dir))
    return docs
