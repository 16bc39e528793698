"""Judging URLs by rules and by what their letters look like.

Rules name hosts and paths.  Where none fits, gradient-boosted trees on lexical
features decide: lengths, depth, digits, entropy, parameters, and how often the
host's suffix, and pieces of its name, stand on unwanted URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townstamp.llm.common import lower_ascii, stored

ALLOW, BLOCK = "allow", "block"
FEATURES = [
    "url_length", "host_length", "path_length", "labels", "depth", "digits", "hyphens", "longest_label",
    "parameters", "entropy", "secure", "suffix_rate", "worst_piece", "best_piece", "usual_piece",
]
PIECE = 4  # letters of a piece of a host's name
PLACES = 1 << 14  # pieces are counted by hash, so their table has a fixed size

#: Invented host names, rulings to start from: gambling, medicine, adult content, scams, advertising.
UNWANTED_NAMES = """
casino-royal mycasino casino24 luckycasino casino.bonus slots-online megaslots freeslots slot-machine jackpot-city bigjackpot jackpots
poker-stars pokernight online-poker pokerchips bets-today bestbets betsnow sportsbets free-bets betting-tips livebetting roulette-wheel
roulettewin gambling-zone gamblers winbig win-cash spin-and-win bingowin cheap-pills pillshop bestpills dietpills pills4u buy-viagra viagra-store
cialisdirect online-pharmacy pharmacy-deals cheapmeds meds-online steroids-shop weightloss-pills adult-videos adultchat xxx-tube xxxmovies
pornhouse freeporn porn-clips sexcams live-sex sexdating hotcams camgirls escort-service escorts nude-pics get-rich-quick easymoney fast-cash
quickcash payday-loans paydaycash free-prizes claim-prize free-iphone crypto-doubler doublecoins replica-watches fake-watches
spamlist spam-mailer ads-server adserver bannerads popads click-ads adtracker tracking-pixel
""".split()
#: Invented host names that nobody minds, with and without hyphens.
WANTED_NAMES = """
new-york jean-paul saint-denis upper-hill city-library library openlibrary the-times dailynews news-archive localnews weather-report forecast
university physics-dept maths.university chem-lab science-journal journals medical-school hospital st-marys-hospital clinic health-info 
cookbook slow-cooker recipes grandmas-kitchen bakery garden-club gardening rose-garden trees birdwatch nature-reserve mountain-hut hiking-trails
bike-repair cycling railway-museum museum art-gallery gallery photo-club photography chess-club chess boardgames puzzles
football-league running-club swim-team tennis rowing-club yoga-studio choir string-quartet jazz-festival music-school guitar-lessons piano
bookshop old-books poetry short-stories authors translators dictionary grammar language-school spanish history-society
genealogy family-tree archives town-hall council parliament law-library courts post-office fire-brigade open-source python-docs
linux-users code-review data-science statistics open-data maps street-map travel-notes train-times airport harbour-view
guesthouse farm-shop cheese-market wool-and-yarn carpenter joe-smith-plumbing anna-maria mueller-bau kinder-garten primary-school
pets animal-shelter vet-practice astronomy star-charts moon-phases winter-sports window-shop essex-county middlesex scunthorpe
""".split()


def host(url: str = "url") -> Column:
    """What follows the first :// up to /, ?, # or the end, A-Z lower-cased; empty for null or without ://."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: str = "url") -> Column:
    """What follows the host up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (verdict, host/path) that fits, as a struct of rule and verdict; else null.

    A rule fits its host and all subdomains, where the path starts with the
    rule's.  The list is a policy kept by hand, so it is part of the plan.
    """
    fitting = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        fitting = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, label) for the names above, 1 for unwanted, with the same suffixes and paths for both kinds."""
    forms = ("http://www.{}.example.com/en/{}.html", "https://{}.example.org/a/{}?page=2", "https://m.{}.example.net/{}", "http://{}.com/{}/")
    names = [(name, 1) for name in UNWANTED_NAMES] + [(name, 0) for name in WANTED_NAMES]
    rows = [(forms[i % 4].format(name, 1000 + 7919 * i % 9000), label) for i, (name, label) in enumerate(names)]
    return spark.createDataFrame(rows, "url string, label int")


def pieces(host: Column) -> Column:
    """Where a host's pieces are counted: each once, of all labels but the last; a label's ends count as letters."""
    labels = F.filter(F.slice(F.reverse(F.split(host, r"\.")), 2, 100), lambda x: x != "")
    ends = F.transform(labels, lambda x: F.concat(F.lit("^"), x, F.lit("$")))
    cut = F.transform(ends, lambda x: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(x) - PIECE + 1, F.lit(1))), lambda i: F.substring(x, i, F.lit(PIECE))
    ))
    return F.array_distinct(F.transform(F.flatten(cut), lambda x: F.pmod(F.xxhash64(x), F.lit(PLACES)).cast("int")))


def piece_counts(labelled: DataFrame) -> DataFrame:
    """One row with two arrays: unwanted and all hosts by piece.  ``labelled``: (host, label)."""
    hosts = labelled.groupBy("host").agg(F.max("label").alias("label"))
    found = hosts.select(F.explode(pieces(F.col("host"))).alias("piece"), "label").groupBy("piece").agg(F.sum("label").alias("bad"), F.count(F.lit(1)).alias("all"))
    bad, every = [0.0] * PLACES, [0.0] * PLACES
    for piece, b, n in found.collect():  # at most PLACES rows
        bad[piece], every[piece] = float(b), float(n)
    return labelled.sparkSession.createDataFrame([(bad, every)], "piece_bad array<double>, piece_all array<double>")


def with_features(urls: DataFrame, suffix_rates: DataFrame, counts: DataFrame) -> DataFrame:
    """``urls`` (host, path, url, ...) with a column per lexical feature and their vector.

    A suffix that ``suffix_rates`` lacks gets the rate of all labelled URLs, in
    the row of suffix null.  A piece's rate is drawn to the same by two hosts.
    """
    url, name, where = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    letters = F.split(name, "")
    shares = F.transform(
        F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.greatest(F.length(name), F.lit(1))
    )
    known = suffix_rates.where(F.col("suffix").isNotNull())
    overall = suffix_rates.where(F.col("suffix").isNull()).select("suffix_rate").first()
    rows = urls.withColumn("suffix", suffix(name)).join(known, "suffix", "left").fillna(overall[0], ["suffix_rate"])
    rates = F.transform(pieces(name), lambda at: (F.get("piece_bad", at) + 2 * overall[0]) / (F.get("piece_all", at) + 2))
    usual = F.aggregate(rates, F.lit(0.0), lambda total, rate: total + rate) / F.size(rates)
    by_piece = {"worst_piece": F.array_max(rates), "best_piece": F.array_min(rates), "usual_piece": F.when(F.size(rates) > 0, usual)}
    rows = rows.crossJoin(F.broadcast(counts))  # one row
    rows = rows.withColumns({n: F.coalesce(rate, F.lit(overall[0])) for n, rate in by_piece.items()}).drop(*counts.columns)
    rows = rows.withColumns({
        "url_length": F.length(url), "host_length": F.length(name), "path_length": F.length(where),
        "labels": F.size(F.split(name, r"\.")), "depth": F.size(F.array_remove(F.split(where, "/"), "")),
        "digits": F.length(F.regexp_replace(url, r"\D", "")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.length(F.regexp_replace(name, "[^-]", "")),
        "longest_label": F.array_max(F.transform(F.split(name, r"\."), F.length)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")), "secure": url.startswith("https").cast("int"),
        "entropy": -F.aggregate(shares, F.lit(0.0), lambda total, p: total + p * F.log2(p)),
    })
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def suffix_rates(labelled: DataFrame, prior: float = 20.0) -> DataFrame:
    """Share of unwanted URLs by host suffix, drawn to the overall share by ``prior`` URLs of it.

    ``labelled``: (host, label), read once.
    """
    counts = stored(labelled.groupBy(suffix(F.col("host")).alias("suffix")).agg(F.sum("label").alias("unwanted"), F.count(F.lit(1)).alias("n")), "suffix-counts")
    overall = counts.agg(F.coalesce(F.sum("unwanted") / F.sum("n"), F.lit(0.0))).first()[0]
    by_suffix = counts.select("suffix", ((F.col("unwanted") + prior * overall) / (F.col("n") + prior)).alias("suffix_rate"))
    top = labelled.sparkSession.range(1).select(F.lit(None).cast("string").alias("suffix"), F.lit(float(overall)).alias("suffix_rate"))
    return stored(by_suffix.unionByName(top), "suffix-rates")


class UrlJudge:
    """Trees and suffix statistics learned from labelled URLs."""

    def __init__(self, labelled: DataFrame, max_urls: int = 20_000, rounds: int = 12, depth: int = 3):
        """``labelled``: (url, label), 1 for unwanted.  The trees learn from about ``max_urls`` of them, dealt by hash; suffixes are counted in all."""
        labelled = labelled.where(F.col("url").isNotNull() & F.col("label").isNotNull())
        rate = max_urls / max(1, labelled.count())
        place = F.shiftrightunsigned(F.xxhash64("url"), 33) / float(1 << 31)
        sample = labelled.where(place < rate).select("url", F.col("label").cast("double").alias("label"))
        sample = stored(sample.withColumns({"host": host(), "path": path()}).repartition(4), "labelled-urls")
        hosts = labelled.select(host().alias("host"), F.col("label").cast("double").alias("label"))
        self.rates, self.pieces = suffix_rates(hosts), piece_counts(hosts)
        self.model: GBTClassificationModel | None = None
        self.only = sample.agg(F.max("label")).first()[0] or 0.0
        if sample.select("label").distinct().count() == 2:
            trees = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=7)
            self.model = trees.fit(self._unseen(sample, hosts))

    def _unseen(self, sample: DataFrame, hosts: DataFrame, folds: int = 5) -> DataFrame:
        """The sample with features as if its hosts were new: their pieces are counted in the other folds only."""
        fold = F.pmod(F.xxhash64("host"), F.lit(folds))
        parts = [with_features(sample.where(fold == n), self.rates, piece_counts(hosts.where(fold != n))) for n in range(folds)]
        for part in parts[1:]:
            parts[0] = parts[0].unionByName(part)
        return parts[0].select("features", "label")

    def judge(self, urls: DataFrame) -> DataFrame:
        """``urls`` (url, host, path, ...) with unwanted, the probability that a URL is.

        If the labelled URLs were all of one kind, or none, every URL is of that kind, or wanted.
        """
        if self.model is None:
            return urls.withColumn("unwanted", F.lit(float(self.only)))
        judged = self.model.transform(with_features(urls, self.rates, self.pieces))
        return judged.select(*[f"`{c}`" for c in urls.columns], F.get(vector_to_array("probability"), F.lit(1)).alias("unwanted"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], judge: UrlJudge, threshold: float = 0.5) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url, ...).

    Returns page_id, url, host, path, rule (null if none fits), verdict and
    unwanted.  A url that is null or has no :// has an empty host and path and
    is judged like any other.
    """
    urls = pages.select("page_id", "url", host().alias("host"), path().alias("path"))
    fitting = fitting_rule(rules, F.col("host"), F.col("path"))
    learned = F.when(F.col("unwanted") >= threshold, BLOCK).otherwise(ALLOW)
    return judge.judge(urls).select(
        "page_id", "url", "host", "path", fitting["rule"].alias("rule"),
        F.coalesce(fitting["verdict"], learned).alias("verdict"), "unwanted",
    )
