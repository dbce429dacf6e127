"""The operators applied to the tables of a folder, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.config import fresh_dir
from eventide.llm.embedding_duplicates import near_duplicate_vectors
from eventide.llm.fingerprint import fingerprint, likeness
from eventide.llm.hard_negatives import hard_negatives
from eventide.llm.jaccard_join import jaccard_groups
from eventide.llm.language import predict_language, train_language_model
from eventide.llm.merkle import folded, leaf_digest, write_manifest
from eventide.llm.mixing import mix_sources
from eventide.llm.neighbours import with_next
from eventide.llm.packing import pack_documents
from eventide.llm.quality import quality_score, train_quality_model
from eventide.llm.surrogates import replace_personal_data
from eventide.llm.url_filter import UrlRule, judge_urls, labelled_urls, train_url_model

URL_RULES = [
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
]


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents that models do not learn from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def near_duplicate_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """How many vectors of its label lie within a cosine of 0.93 of each, and their groups."""
    return near_duplicate_vectors(_table(spark, base, "embeddings"))


def surrogate_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return replace_personal_data(_table(spark, base, "documents"), os.environ.get("SURROGATE_KEY", "surrogates"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return jaccard_groups(_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, with its confidence."""
    documents = _table(spark, base, "documents")
    model = train_language_model(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"),
                             predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"), F.col("found.accepted").alias("accepted"))


def edited_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are.

    The edited text has its second half replaced by the start of the next document.
    """
    texts = _table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("fingerprint", fingerprint(F.col("text")))
    rows = with_next(texts, "doc_id", ["text", "fingerprint"]).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    rows = rows.withColumn("edited", edited).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        fingerprint(F.col("edited")).alias("edited_fingerprint"), "next_fingerprint")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(_table(spark, base, "documents"), tokenizer)


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Which pages' URLs are allowed and which blocked, by rule or by the classifier."""
    model = train_url_model(labelled_urls(spark))
    return judge_urls(_table(spark, base, "pages").select("page_id", "url"), URL_RULES, model)


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is of good quality, and whether it passes at 0.7."""
    documents = _table(spark, base, "documents")
    model = train_quality_model(documents.where(~held_out()), _table(spark, base, "labels").where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents resampled so that all sources weigh the same, in shuffled order."""
    return mix_sources(_table(spark, base, "documents"))


def proven_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document checked against the manifest of all documents by its own proof.

    Half of them are presented without their line breaks, which must show.
    """
    documents = _table(spark, base, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))) \
        .otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaves = documents.select("doc_id", "source", leaf_digest(*fields, "text").alias("leaf"),
                              leaf_digest(*fields, altered).alias("presented"))
    manifest = write_manifest(leaves, fresh_dir(spark, "manifest"), group="source", key="doc_id", digest="leaf")
    siblings = F.transform("proof", lambda s: F.concat(s["before"], s["after"]))
    checked = manifest.proofs(spark).select(
        "doc_id", "leaf", "subroot", F.lit(manifest.root).alias("root"),
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded("presented", "proof").alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def mined_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives for every hundredth vector, among vectors of which a seventh is labelled anew.

    Components are taken in steps of 1/256, so that scores are whole numbers.
    """
    vectors = _table(spark, base, "embeddings").where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return hard_negatives(vectors.select("vec_id", label.alias("label"), steps.alias("embedding")),
                          F.col("vec_id") % 100 == 0)
