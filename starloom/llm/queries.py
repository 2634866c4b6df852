"""The corpus jobs over stored tables: each applies one operator to a whole table in ``raw_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.byte_bpe import ranks_file, token_digests
from starloom.llm.decontamination import find_benchmark_text
from starloom.llm.html_text import extract_pages
from starloom.llm.jaccard_join import link_similar_texts
from starloom.llm.language_mix import learn_languages, predict_languages
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.phrases import collocations
from starloom.llm.quality_rules import judge
from starloom.llm.repeated_bytes import removal_digests
from starloom.llm.secret_scan import find_secrets
from starloom.llm.sequence_packing import pack_documents
from starloom.llm.token_blocks import token_block_index, write_token_blocks

#: Documents with this remainder are kept out of training, to measure predictions on.
HELD_OUT_FOLDS = 5
#: A document is contaminated if at least one word in so many lies in a benchmark window.
CONTAMINATED_SHARE = 20
END_OF_DOCUMENT = 2
#: The id that ends each document in packed sequences, and the tokens in a sequence.
END_IN_SEQUENCE, SEQUENCE_TOKENS = 1, 4096


def _table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir}/{name}.parquet")


def repeated_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line exactly or but for one word."""
    return remove_repeated_lines(_table(spark, raw_dir, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(_table(spark, raw_dir, "pages"))


def document_secrets(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where every document holds credentials, access keys, hexadecimal secrets, signed tokens and private keys."""
    return find_secrets(_table(spark, raw_dir, "documents"))


def document_tokens(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Number and digest of every document's byte-level BPE ids, and the digest of the bytes they decode to."""
    return token_digests(_table(spark, raw_dir, "documents"), ranks_file())


def document_quality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The counts behind the quality rules and the verdict on every document."""
    return judge(_table(spark, raw_dir, "documents"), _table(spark, raw_dir, "labels")).drop("text_hash")


def document_languages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The main language of every document, learned from the labelled documents that are not held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 0
    docs = _table(spark, raw_dir, "documents")
    names, table = learn_languages(docs.where(~held_out), "lang", "text")
    found = predict_languages(docs, names, table)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture")


def similar_documents(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return link_similar_texts(_table(spark, raw_dir, "documents"))


def compressed_tokens(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Place, size and checksum of every document's ids, read back from the compressed token blocks."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_block_index(*write_token_blocks(_table(spark, raw_dir, "documents"), tokenizer, END_OF_DOCUMENT))


def benchmark_contamination(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_benchmark_text(_table(spark, raw_dir, "documents"), _table(spark, raw_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"), "spans")


def is_contaminated():
    """Whether the counts of ``find_benchmark_text`` make a document part of the benchmark."""
    return F.expr(f"n_hit > 0 AND {CONTAMINATED_SHARE} * n_hit >= n_words")


def repeated_strings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier in the corpus."""
    return removal_digests(_table(spark, raw_dir, "documents"))


def packed_sequences(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, raw_dir, "documents"), tokenizer, END_IN_SEQUENCE, SEQUENCE_TOKENS)


def common_phrases(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fixed phrases of every language."""
    return collocations(_table(spark, raw_dir, "documents"))
