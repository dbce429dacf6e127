"""Language, quality, fingerprints and URL filters on small tables that the tests make up."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from eventide.config import fresh_dir
from eventide.llm.fingerprint import fingerprint, likeness
from eventide.llm.language import predict_language, train_language_model
from eventide.llm.neighbours import with_next
from eventide.llm.quality import quality_score, train_quality_model
from eventide.llm.queries import quality_scores
from eventide.llm.url_filter import UrlRule, judge_urls, labelled_urls, train_url_model, url_host

WORDS = {"en": "the house with water and this other thing would there".split(),
         "de": "das haus mit wasser und auch nicht über straße werden".split()}


def _text(lang, seed, size=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(rng.choice(WORDS[lang]) for _ in range(size))


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, _text(lang, i), lang) for i in range(120) for lang in WORDS]
    return spark.createDataFrame([*rows, (None, None, "en"), (7, "no language", None)], "doc_id long, text string, lang string")


def test_languages_of_unseen_and_odd_texts(spark, texts):
    model = train_language_model(texts)
    rows = [(1, _text("en", "x")), (2, _text("de", "y", 20_000)), (3, None), (4, ""), (5, "123 --"), (6, "straße")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.p for r in docs.select("doc_id", predict_language(F.col("text"), model).alias("p")).collect()}
    assert [found[i].lang for i in range(1, 7)] == ["en", "de", "und", "und", "und", "de"]
    assert [found[i].accepted for i in range(1, 6)] == [True, True, False, False, False]
    assert all(0 <= p.score <= 1 for p in found.values())
    assert docs.limit(0).select(predict_language(F.col("text"), model)).count() == 0


def test_no_labelled_texts_is_an_error(texts):
    with pytest.raises(ValueError, match="no labelled texts"):
        train_language_model(texts.limit(0))


def test_quality_tells_junk_from_prose(spark, texts):
    junk = texts.where("lang = 'en'").select((F.col("doc_id") + 1000).alias("doc_id"),
                                             F.replace("text", F.lit(" "), F.lit("### $$$ ")).alias("text"))
    documents = texts.where("lang = 'en'").select("doc_id", "text").union(junk)
    labels = documents.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality")).dropna()
    model = train_quality_model(documents, labels.union(labels))
    rows = [(1, _text("en", "new")), (2, _text("en", "new").replace(" ", "### $$$ ")), (3, None), (4, "")]
    scores = {r[0]: r[1] for r in spark.createDataFrame(rows, "doc_id long, text string")
              .select("doc_id", quality_score(F.col("text"), model)).collect()}
    assert scores[1] > 0.7 > scores[2]
    assert scores[3] == scores[4] and 0 <= scores[3] <= 1


def test_held_out_labels_change_no_score(spark, texts):
    rows = [(i, ("### $$$ " if i % 3 == 0 else " ").join(_text("en", i).split())) for i in range(200)]
    scores = []
    for wrong in (False, True):
        folder = fresh_dir(spark, "labelled")
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(i, int(i % 3 > 0) ^ int(wrong and zlib.crc32(str(i).encode()) % 4 == 2)) for i, _t in rows],
                              "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        scores.append({r.doc_id: (r.held_out, r.score, r.predicted) for r in quality_scores(spark, folder).collect()})
    assert scores[0] == scores[1] and {h for h, _s, _p in scores[0].values()} == {True, False}
    assert sum(p == (i % 3 > 0) for i, (_h, _s, p) in scores[0].items()) > 190


def test_fingerprints_follow_edits(spark):
    rng = random.Random(4)
    text = " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(1500))
    rows = [(1, text, text), (2, text, text[:-40] + _text("de", 1, 8)), (3, text, "x" * 500), (4, None, ""), (5, "ab", None)]
    found = (spark.createDataFrame(rows, "id int, a string, b string")
             .select("id", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
             .withColumn("near", likeness(F.col("a"), F.col("b"))).orderBy("id").collect())
    near = [r.near for r in found]
    assert near[0] == near[3] == 1 and 0.9 < near[1] < 1 and near[2] < 0.5
    assert found[3].a == found[3].b


def test_next_row_wraps_around(spark):
    ids = [5, 1, 9, 3, 7, 2, 100, 50]
    rows = with_next(spark.createDataFrame([(i, f"t{i}") for i in ids], "id long, text string").repartition(3), "id", ["text"])
    order = sorted(ids)
    assert {r.id: r.next_text for r in rows.collect()} == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}


def test_url_rules_and_classifier(spark):
    rules = [UrlRule("org", "/", "allow"), UrlRule("example.org", "/a/", "block")]
    urls = ["https://casino-bets.example.com/en/1", "https://weather.example.net/en/2?x=/a/", "http://m.Example.ORG/a/1",
            "http://notexample.org/a/1#f", None, "no address", "x://casino.example.org?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("old"))
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict)
             for r in judge_urls(pages, rules, train_url_model(labelled_urls(spark))).collect()}
    assert found[0] == ("casino-bets.example.com", "/en/1", None, "block")
    assert found[1] == ("weather.example.net", "/en/2", None, "allow")
    assert found[2] == ("m.example.org", "/a/1", "example.org/a/", "block")
    assert found[3] == ("notexample.org", "/a/1", "org/", "allow")
    assert found[4][:3] == found[5][:3] == ("", "", None)
    assert found[6][:3] == ("casino.example.org", "", None)


def test_url_examples_share_no_site_with_the_pages_to_judge(spark, data_dir):
    def sites(urls):
        name = F.regexp_extract(url_host(F.col("url")), r"([^.]+)\.example\.\w+$", 1)
        return {r[0] for r in urls.select(name).distinct().collect()} - {""}

    assert not sites(labelled_urls(spark)) & sites(spark.read.parquet(f"{data_dir}/sf0.1/pages.parquet"))


def test_known_language_reads_every_text_once(spark, capsys):
    rows = [(i, _text(lang, i), lang, "web", 300) for i, lang in enumerate([*WORDS] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = known_language(spark, docs, "")
    kept.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython [") == 1
    assert kept.columns == docs.columns
    found = {(r.doc_id, r.lang) for r in kept.collect()}
    assert found and found <= {(r[0], r[2]) for r in rows}
