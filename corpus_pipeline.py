"""A training corpus from raw documents: five stages, each over all that the one before kept.

Every stage takes and returns the documents table, written out between stages, so
a stopped run can go on from the last finished one.  The last stage returns where
each document's tokens lie in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.common import read_table
from wattlake.llm.jaccard_join import link_texts
from wattlake.llm.language_mix import UNKNOWN, held_out, identify_languages, learn_languages
from wattlake.llm.line_dedup import drop_repeated_lines
from wattlake.llm.packing import pack_documents
from wattlake.llm.personal_data import find_personal_data, learn_field
from wattlake.session import scratch_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _with_text(docs: DataFrame) -> DataFrame:
    """The documents with the lengths of their new texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and fill in missing language labels.

    If no document teaches a language, missing labels stay null.
    """
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct(COLUMNS).alias("row"), "text")
    found = identify_languages(rows, learn_languages(docs.where(~held_out())), "row")
    return found.select("row.*", F.nullif("lang_pred", F.lit(UNKNOWN)).alias("found")).withColumn(
        "lang", F.coalesce("lang", "found")).select(COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that three or more documents share, save in the last of them.

    Rows with the same id count as one document; those without an id stay as they are.
    """
    return _with_text(drop_repeated_lines(docs, ["lang", "source"]))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest id.

    Ids can be missing or repeated, so rows are told apart by all they hold.
    """
    rows = docs.select(F.xxhash64(*COLUMNS).alias("row"), *COLUMNS)
    groups = link_texts(rows, "row").select("row", "component_id").distinct()
    first = rows.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    # Rows that share a hash but differ are both kept.
    return rows.join(first.select("first.row"), "row").dropDuplicates(["row", *COLUMNS]).select(COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    rows = docs.select(F.struct("doc_id", "lang", "source").alias("row"), "text")
    return _with_text(find_personal_data(rows, learn_field(docs), "row").select("row.*", F.col("masked").alias("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


STAGES = [
    ("identify_language", identify_language),
    ("remove_repeated_lines", remove_repeated_lines),
    ("remove_near_duplicates", remove_near_duplicates),
    ("mask_personal_data", mask_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
