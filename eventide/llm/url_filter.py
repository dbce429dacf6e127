"""URL filtering by rules for hosts and paths, and by a learned classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and
path, fitted to a small labelled table of URLs. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
SIZES = (3, 4, 5)

# Example URLs: label 1 is to be blocked. Made up, from the subjects of public block lists
# (gambling, medicine, adult, advertising, link spam, credit, prizes, pirated goods) and from everyday sites.
BLOCKED_EXAMPLES = """
https://casino-royal.example.com/play https://www.online-casino.example.net/slots https://mobilecasino.example.org/bonus
https://poker-bonus.example.net/join https://royal-roulette.example.com/tables https://www.jackpot-slots.example.org/spin
https://sportsbetting.example.net/odds https://betting-tips.example.com/today https://bet-online.example.org/live
https://blackjack-vip.example.com/register https://www.bingo-jackpot.example.net/tickets https://lotto-winner.example.org/claim
https://viagra-online.example.net/order https://pills-shop.example.org/buy https://www.cheap-meds.example.com/order
https://discount-pharmacy.example.net/cart https://diet-pills.example.com/offer https://cialis-store.example.org/checkout
https://xxx-videos.example.com/hot https://www.porn-tube.example.net/watch https://adult-cams.example.org/live
https://sexy-chat.example.com/join https://www.adult-dating.example.net/members https://free-porn.example.org/new
https://adserver.example.com/banner https://www.ads-network.example.org/pixel https://ad-tracker.example.net/click
https://click-tracking.example.com/redirect https://popup-ads.example.net/show https://tracking-pixel.example.org/collect
https://link-exchange.example.net/submit https://www.spam-links.example.com/seo https://buy-backlinks.example.org/packages
https://seo-link-farm.example.com/list https://mass-mailer.example.net/send https://spam-bot.example.org/post
https://payday-loans.example.com/apply https://www.quick-cash-loans.example.net/now https://bad-credit-loan.example.org/offer
https://win-prize.example.org/claim https://free-iphone.example.com/winner https://www.free-giftcards.example.net/survey
https://get-rich-fast.example.com/start https://crypto-doubler.example.net/deposit https://www.work-from-home-cash.example.org/join
https://replica-watches.example.net/shop https://cheap-handbags.example.com/sale https://www.fake-diploma.example.org/order
https://crack-keygen.example.com/download https://torrent-warez.example.net/top https://www.free-cracks.example.org/serials
""".split()
ALLOWED_EXAMPLES = """
https://news.example.com/2024/city-council https://www.weather.example.org/forecast https://library.example.net/catalogue/1234
https://blog.gardening.example.com/roses https://university.example.org/courses/physics https://www.cooking.example.net/recipes/825
https://travel.example.com/guides/lisbon https://history.example.org/articles/685 https://museum.example.com/collection/42
https://www.hospital.example.org/contact https://football-club.example.net/results https://open-data.example.com/tables
https://city-hall.example.org/services https://m.book-club.example.net/reading https://bird-watching.example.com/species
https://www.free-software.example.org/download https://farm-museum.example.net/visit https://railway.example.com/timetable
https://www.mathematics.example.org/algebra https://chemistry.example.net/elements https://blog.photography.example.com/lenses
https://school.example.org/calendar https://www.parliament.example.net/debates https://court.example.com/decisions/77
https://astronomy.example.org/planets https://m.cinema.example.com/tonight https://www.orchestra.example.net/concerts
https://bakery.example.com/bread https://architecture.example.org/bridges https://www.dictionary.example.net/words/house
https://encyclopedia.example.org/entry/river https://blog.knitting.example.net/patterns https://insurance.example.com/claims
https://www.bank.example.org/branches https://airport.example.net/arrivals https://mail.example.com/help
https://www.developer.example.org/docs/install https://forum.cycling.example.com/topic/91 https://geology.example.net/minerals
https://www.charity.example.com/donate https://law-review.example.org/issues/12 https://hotel.example.net/rooms
https://zoo.example.com/animals https://m.radio.example.org/programme https://www.furniture.example.net/chairs
https://language-school.example.com/lessons https://health.example.org/advice https://www.economy.example.net/reports/2023
https://music.example.com/albums https://wiki.example.org/page/main https://www.swimming.example.net/lanes
""".split()


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host, all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The example URLs as a table of ``url`` and ``label`` (1: block)."""
    rows = [(u, 1) for u in BLOCKED_EXAMPLES] + [(u, 0) for u in ALLOWED_EXAMPLES]
    return spark.createDataFrame(rows, "url string, label int")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null and where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path with their ends marked, each named after its part."""
    def grams(text: Column, part: str, size: int) -> Column:
        padded = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.length(padded) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(part), F.substring(padded, i, F.lit(size))))

    return F.flatten(F.array(*(grams(text, part, n) for n in SIZES for text, part in ((host, "host "), (path, "path ")))))


def train_url_model(labelled: DataFrame, url: str = "url", label: str = "label") -> PipelineModel:
    """Fit the classifier to a small table of URLs (label 1: block).

    Rows without URL or label teach nothing.
    """
    rows = labelled.select(F.col(url).alias("url"), F.col(label).cast("double").alias("label")).dropna()
    grams = rows.select("label", _ngrams(url_host(F.col("url")), url_path(F.col("url"))).alias("_grams"))
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_counts", numFeatures=BUCKETS),
        Normalizer(inputCol="_counts", outputCol="_features"),
        LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_margin",
                           predictionCol="_block", regParam=0.0003, standardization=False, maxIter=50),
    ]).fit(grams.coalesce(1))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """A struct of the ``name`` and ``verdict`` of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = (host == rule.host) | host.endswith("." + rule.host)
        found = F.when(fits & path.startswith(rule.path),
                       F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], model: PipelineModel, *,
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row.

    A rule decides where one fits; else the classifier does, from a probability of
    one half on. Null URLs and those without ``://`` have an empty host and path
    and are judged all the same. Columns of the added names are replaced.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "block_probability")]
    host, path = F.col("_host"), F.col("_path")
    judged = model.transform(pages.withColumns({"_host": url_host(F.col(url)), "_path": url_path(F.col(url))})
                             .withColumn("_grams", _ngrams(host, path)))
    probability = vector_to_array("_probability")[1]
    found = matching_rule(host, path, rules)
    learned = F.when(probability >= 0.5, "block").otherwise("allow")
    return judged.select(*kept, host.alias("host"), path.alias("path"), found["name"].alias("rule"),
                         F.coalesce(found["verdict"], learned).alias("verdict"),
                         probability.alias("block_probability"))
