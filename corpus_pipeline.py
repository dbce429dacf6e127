"""Preparation of a text corpus for training, as stages over the documents table.

Each stage takes all rows that the stage before it kept and returns a table. All
but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import stage
from eventide.llm.jaccard_join import jaccard_groups, small_ids
from eventide.llm.language import predict_language, train_language_model
from eventide.llm.mixing import mix_sources
from eventide.llm.packing import pack_documents
from eventide.llm.surrogates import replace_personal_data

# Read from the environment, so that surrogates cannot be worked out from the code.
SURROGATE_KEY_VARIABLE = "SURROGATE_KEY"


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised, and state it in ``lang``."""
    # as rows of an array, since a filter on the prediction itself would have every text read by it twice
    found = docs.select("*", F.explode(F.array(predict_language(F.col("text"), train_language_model(docs)))).alias("_found"))
    return found.where("_found.accepted").withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: five-word shingles, 80 percent shared.

    It is the one with the smallest ``doc_id``. Ids may be null or repeated, so rows are
    told apart by numbers of their own.
    """
    numbered = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = jaccard_groups(numbered, key="_row", width=5, percent=80).join(numbered.select("_row", "doc_id"), "_row")
    first = groups.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first"))
    # mostly far fewer rows go than stay, so their ids are the shorter list
    copies = stage(numbered.select("_row").join(first.select("first._row"), "_row", "left_anti"), "document-copies")
    return numbered.join(small_ids(copies), "_row", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by surrogates; all documents stay."""
    changed = replace_personal_data(docs, os.environ.get(SURROGATE_KEY_VARIABLE, "surrogates"))
    return changed.withColumn("n_chars", F.length("text").cast("long"))


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that all sources weigh the same, in shuffled order."""
    return mix_sources(docs).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of all documents packed into training sequences, one row per piece."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("source mix", balanced_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
