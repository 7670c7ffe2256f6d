"""Block or allow web pages by their address.

Rules decide the addresses they fit.  A logistic regression on hashed character
n-grams of host and path decides the others; it is trained from a small table of
labelled addresses.  Everything runs as DataFrame functions and Spark's own
learner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# (host, start of the path, verdict); a host covers its subdomains.
PAGE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"),
              ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

# Made-up addresses that show what is wanted and what is not.
UNWANTED_HOSTS = ("cheap-pills.shop", "online-casino.bet", "adult-videos.tv", "free-viagra.store", "spam-links.info",
                  "link-farm.biz", "xxx-cams.live", "casino-bonus.win", "payday-loans.click", "warez-crack.download",
                  "adult-dating.date", "replica-watches.sale", "porn-tube.xxx", "betting-tips.bet", "pills-online.pharmacy",
                  "spam-farm.site", "malware-host.top", "phishing-login.click", "adult-x.club", "cheap-meds.shop",
                  "ads-network.click", "ad-tracker.info", "free-bets.win", "tracking-pixel.biz", "free-casino.bet")
WANTED_HOSTS = ("library.edu", "science-news.org", "blog.maria.dev", "recipes.food", "museum.art", "docs.python.guide",
                "city-council.gov", "weather.today", "history.wiki", "www.university.edu", "m.newspaper.com", "garden.blog",
                "open-data.org", "music-school.com", "www.travel-notes.com", "health.gov", "forum.cycling.cc", "maths.help",
                "books.review", "www.village-school.org", "theatre.arts", "m.north-coast.com", "the-other-thing.blog",
                "www.mathematics.org", "thin-ice.com", "blog.birthday-cakes.com", "station.radio", "www.nation.com")
LABELLED_PATHS = ("/en/12", "/de/345.html", "/fr/7/", "/articles/2024/08", "")
# Hosts that have both kinds of pages, so that only the path tells them apart.
NEUTRAL_HOSTS = ("north-hill.com", "pages.maria-k.net", "www.openspace.io", "my-site.co", "users.hosting.org", "blue-river.info")
UNWANTED_PATHS = ("/online-casino/welcome", "/casino/free-spins", "/cheap-pills/order", "/buy-viagra/now", "/adult-videos/new",
                  "/xxx/cams.html", "/porn/free", "/betting/tips", "/payday-loans/apply", "/warez/crack-download",
                  "/replica-watches/sale", "/phishing/verify-login", "/spam/links", "/poker/bonus", "/adult-dating/join")
WANTED_PATHS = ("/library/books", "/science/news", "/recipes/soup.html", "/museum/visit", "/weather/today", "/history/towns",
                "/garden/roses", "/health/advice", "/school/timetable", "/docs/install", "/music/lessons", "/travel/notes",
                "/council/minutes", "/theatre/plays", "/about/contact")

FEATURES = 1 << 12
NGRAM = 4


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    in lower case; empty for a null address or one without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is undefined."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule as text and its verdict, or nulls.  For short
    rule lists: each rule is one condition."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for domain, start, says in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        name, verdict = F.when(fits, domain + start).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def ngrams(host: Column, path: Column, n: int = NGRAM) -> Column:
    """Character n-grams of ``^host$`` and ``^path$``, marked with where they are from."""
    def of(text: Column, mark: str) -> Column:
        text = F.concat(F.lit("^"), text, F.lit("$"))
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(text) - (n - 1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))
    return F.concat(of(host, "h"), of(path, "p"))


def _vectors(urls: DataFrame) -> DataFrame:
    counts = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    return counts.transform(urls.withColumn("_grams", ngrams(F.col("host"), F.col("path"))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """``url, unwanted``: the small table that the model learns from."""
    hosts = [(h, 1.0) for h in UNWANTED_HOSTS] + [(h, 0.0) for h in WANTED_HOSTS]
    paths = [(p, 1.0) for p in UNWANTED_PATHS] + [(p, 0.0) for p in WANTED_PATHS + LABELLED_PATHS]
    rows = [(f"https://{h}{p}", y) for h, y in hosts for p in LABELLED_PATHS] + [(f"https://{h}{p}", y) for h in NEUTRAL_HOSTS for p, y in paths]
    return spark.createDataFrame(rows, "url string, unwanted double")


def train(labelled: DataFrame, strength: float = 0.01) -> LogisticRegressionModel:
    """Fit the model on ``url, unwanted`` rows (1: block, 0: allow)."""
    rows = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "unwanted")
    learner = LogisticRegression(featuresCol="_features", labelCol="unwanted", regParam=strength, maxIter=60)
    return learner.fit(_vectors(rows.coalesce(1)))


def judge(pages: DataFrame, model: LogisticRegressionModel, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, p_block`` for every row of ``pages``.

    ``pages`` has page_id and url; other columns are left out.  Repeated rows
    are judged each.  A null or hostless address has an empty host and path,
    which the model judges like any other."""
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    model.setProbabilityCol("_odds").setRawPredictionCol("").setPredictionCol("")
    scored = model.transform(_vectors(parts)).withColumn("p_block", vector_to_array("_odds")[1])
    rule, says = rule_for(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("p_block") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(says, learned).alias("verdict"), "p_block")


def judge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on every page's address."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, train(labelled_urls(spark)), PAGE_RULES)
