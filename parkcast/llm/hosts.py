"""URL filtering by rules and by the reputation of hosts.

Labelled pages of a host are good or bad outcomes.  A host with few of them
says little, so its rate is shrunk towards that of its registered domain, which
is shrunk towards that of its suffix, and that towards the rate of all pages.
Each level is a beta-binomial model whose prior strength is estimated from how
much the children of a level differ (empirical Bayes).  A host is blocked only
where even the upper bound of its posterior rate of good pages is low.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parkcast.session import materialize

#: Second-level labels under which two-letter country domains register names, such as co.uk, or.jp or gob.es.
REGISTRIES = (
    "ac", "ad", "art", "asso", "biz", "club", "co", "com", "coop", "ed", "edu", "firm", "gen", "go", "gob", "gouv", "gov",
    "govt", "gr", "id", "idv", "ind", "info", "k12", "lg", "ltd", "me", "med", "mil", "mod", "muni", "name", "ne", "net", "nhs",
    "nic", "nom", "or", "org", "plc", "police", "pro", "re", "res", "sch", "school", "store", "tm", "tv", "web",
)
#: Suffixes of one label below others under which sites of strangers live side by side.
SHARED_HOSTS = ("appspot.com", "blogspot.com", "github.io", "gitlab.io", "herokuapp.com", "netlify.app", "pages.dev", "vercel.app",
                "web.app", "wordpress.com")
#: An address in place of a name: four numbers, or IPv6 in brackets.
ADDRESS = r"^([0-9]+\.[0-9]+\.[0-9]+\.[0-9]+|\[.*\])$"


@dataclass(frozen=True)
class UrlRule:
    """Judges a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str = "/"
    verdict: str = "block"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest of a short list of rules that fits, as (rule, verdict); null where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host, r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def with_levels(hosts: DataFrame) -> DataFrame:
    """Add the ``suffix`` and the registered ``domain`` of ``host`` (without its port).

    An address has no parents: it is its own domain, and its suffix is empty."""
    name = F.regexp_replace("host", ":[0-9]*$", "")
    address, labels = name.rlike(ADDRESS), F.split(name, r"\.")
    n = F.size("_labels")
    last = F.element_at("_labels", -1)
    country = (F.length(last) == 2) & (n >= 2) & F.try_element_at("_labels", F.lit(-2)).isin(*REGISTRIES)
    shared = F.array_join(F.slice("_labels", F.greatest(n - 1, F.lit(1)), 2), ".").isin(*SHARED_HOSTS)
    size = F.when(country | shared, 2).otherwise(1)
    tail = lambda k: F.array_join(F.slice("_labels", F.greatest(n - k, F.lit(0)) + 1, k), ".")
    return (hosts.withColumn("_labels", labels).withColumn("suffix", F.when(address, "").otherwise(tail(size)))
            .withColumn("domain", F.when(address, name).otherwise(tail(size + 1))).drop("_labels"))


def prior_strength(children: DataFrame) -> float:
    """How many pages the parent's rate is worth: moments of the beta-binomial.

    ``children`` has ``n``, ``good`` and the parent's rate ``prior``."""
    m = F.greatest(F.least(F.col("prior"), F.lit(1 - 1e-6)), F.lit(1e-6))
    row = children.where("n > 0").agg(
        F.sum(F.pow(F.col("good") - F.col("n") * m, 2) / (m * (1 - m)) - F.col("n")).alias("excess"),
        F.sum(F.col("n") * (F.col("n") - 1.0)).alias("pairs")).first()
    spread = (row.excess or 0.0) / row.pairs if row.pairs else 0.0
    spread = min(max(spread, 1e-4), 0.5)  # 1 to 9,999 pages
    return 1 / spread - 1


def host_reputation(hosts: DataFrame, z: float = 2.0) -> DataFrame:
    """Posterior rate of good pages of each host, and bounds ``z`` deviations away from it.

    ``hosts`` has one row per ``host`` with ``n`` labelled pages, ``good`` of
    them good; a host without labelled pages gets what its domain says.
    Returns ``host``, ``rate``, ``lower`` and ``upper``."""
    hosts = materialize(with_levels(hosts))
    counts = [F.sum("n").alias("n"), F.sum("good").alias("good")]
    total = hosts.agg(*counts).first()

    def posterior(level: DataFrame) -> DataFrame:
        strength = prior_strength(level)
        a = F.col("good") + strength * F.col("prior")
        size = F.col("n") + strength
        return level.withColumn("rate", a / size).withColumn(
            "deviation", F.sqrt(F.col("rate") * (1 - F.col("rate")) / (size + 1)))

    suffixes = posterior(hosts.groupBy("suffix").agg(*counts).withColumn(
        "prior", F.lit(((total.good or 0) + 1) / ((total.n or 0) + 2))))
    domains = posterior(hosts.groupBy("suffix", "domain").agg(*counts).join(
        suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"))
    return posterior(hosts.join(domains.select("suffix", "domain", F.col("rate").alias("prior")), ["suffix", "domain"])).select(
        "host", "rate", (F.col("rate") - z * F.col("deviation")).alias("lower"), (F.col("rate") + z * F.col("deviation")).alias("upper"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[UrlRule], least_good: float = 0.5) -> DataFrame:
    """Allow or block every row of ``pages`` (``page_id``, ``url``).

    The longest fitting rule decides.  Without one, a host is blocked where the
    upper bound of its rate of good pages is below ``least_good``.
    ``outcomes`` has ``page_id`` and ``good`` (1 or 0); the worst label of a
    page counts, null ones don't.  A url that is null or has no ``://`` has an
    empty host and path and is judged as one more host; repeated rows are
    judged each; further columns are ignored.  Returns ``page_id``, ``host``,
    ``path``, ``rule``, ``verdict``, ``rate`` and ``upper``."""
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    worst = outcomes.groupBy("page_id").agg(F.min("good").cast("long").alias("good"))
    hosts = urls.select("page_id", "host").join(worst, "page_id", "left").groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    found = urls.join(host_reputation(hosts), "host").withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("upper") < least_good, "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("_rule.rule").alias("rule"),
                        F.coalesce(F.col("_rule.verdict"), learned).alias("verdict"), "rate", "upper")
