"""URL filter: fixed rules first, then the reputation of the host.

A host's rate of bad pages is estimated from labelled pages. Few labels say little, so the rate
is shrunk through beta-binomial priors: the suffix towards all pages, the registered domain
towards its suffix, and the host towards its domain. A host is blocked only if even the lower
bound of its posterior rate is too high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.skew import join_groups
from portolan.llm.storage import stored

#: Verdict by host and path prefix; a rule holds for all subdomains of its host.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
MAX_BAD_RATE = 0.5
BOUND_DEVIATIONS = 1.645
LEVELS = ["suffix", "domain", "host"]


def split_url(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``; both are empty without ``://``."""
    # [\s\S] also matches line breaks, which a dot does not
    host = F.regexp_extract(url, r"\A[\s\S]*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"\A[\s\S]*?://[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumns(
        {"host": F.translate(F.coalesce(host, F.lit("")), upper, upper.lower()), "path": F.coalesce(path, F.lit(""))}
    )


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or null."""

    def fits(rule: str) -> Column:
        host, _, path = rule.partition("/")
        return ((F.col("host") == host) | F.endswith("host", F.lit(f".{host}"))) & F.startswith("path", F.lit(f"/{path}"))

    longest_first = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest_first), F.lit(None).cast("string"))


def host_reputation(counts: DataFrame) -> DataFrame:
    """Posterior of each host's rate of bad pages: ``host``, ``n_pages``, ``bad_rate``, ``bad_rate_bound``.

    ``counts`` has one row per host: ``host``, ``n_pages``, ``n_labelled`` and ``n_bad``. The strength
    of each level's prior comes from how much the rates of that level differ (method of moments),
    between one and a hundred labelled pages. Without any label the rate is one half.
    """
    parts = F.split("host", r"\.")
    hosts = counts.withColumns(
        {"suffix": F.element_at(parts, -1), "domain": F.array_join(F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2), ".")}
    )
    everything = hosts.agg(((F.sum("n_bad") + 1) / (F.sum("n_labelled") + 2)).alias("prior"))
    above = None
    for level in LEVELS:
        own = hosts.groupBy(*LEVELS[: LEVELS.index(level) + 1]).agg(
            *(F.sum(c).alias(c) for c in ("n_pages", "n_labelled", "n_bad"))
        )
        own = own.join(F.broadcast(everything)) if above is None else own.join(above, LEVELS[: LEVELS.index(level)])
        rate = F.try_divide("n_bad", "n_labelled")
        spread = F.sum((rate - F.col("prior")) ** 2 * F.col("n_labelled")) / F.sum("n_labelled")
        noise = F.sum(F.when(F.col("n_labelled") > 0, F.col("prior") * (1 - F.col("prior")))) / F.sum("n_labelled")
        usual = F.avg(F.col("prior") * (1 - F.col("prior")))
        fitted = F.try_divide(usual, F.greatest(spread - noise, F.lit(0.0))) - 1
        strength = own.agg(F.greatest(F.lit(1.0), F.least(F.lit(100.0), F.coalesce(fitted, F.lit(100.0)))).alias("strength"))
        weight = F.col("n_labelled") + F.col("strength")
        own = own.join(F.broadcast(strength)).withColumn("rate", (F.col("n_bad") + F.col("prior") * F.col("strength")) / weight)
        if level != LEVELS[-1]:
            above = own.select(*LEVELS[: LEVELS.index(level) + 1], F.col("rate").alias("prior"))
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (weight + 1))
    return own.select(
        "host", "n_pages", F.col("rate").alias("bad_rate"), (F.col("rate") - BOUND_DEVIATIONS * deviation).alias("bad_rate_bound")
    )


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str], page_id: str = "page_id") -> DataFrame:
    """``(page_id, host, path, rule, verdict, bad_rate)`` for every row of ``pages``.

    ``outcomes`` has ``page_id`` and ``bad`` for the labelled pages, at most one row each; a null
    ``bad`` is no label. A page without a usable url belongs to the host ``''``.
    """
    rows = stored(split_url(pages.select(F.col(page_id).alias("page_id"), "url")).drop("url"), "page-hosts")
    labelled = rows.select("page_id", "host").join(outcomes.select("page_id", "bad"), "page_id", "left")
    counts = labelled.groupBy("host").agg(
        F.count("*").alias("n_pages"), F.count("bad").alias("n_labelled"), F.count_if("bad").alias("n_bad")
    )
    hosts = stored(host_reputation(counts), "host-reputation")
    judged = join_groups(rows, hosts, "host", "n_pages").withColumn("rule", matching_rule(rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    by_host = F.when(F.col("bad_rate_bound") > MAX_BAD_RATE, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "bad_rate")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's url.

    A page shows the document whose number its path carries. It is bad if that document is
    labelled as toxic or of low quality.
    """
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    shown = split_url(pages).select("page_id", F.regexp_extract("path", r"/(\d{1,18})", 1).try_cast("long").alias("doc_id"))
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad")
    return filter_urls(pages, shown.join(labels, "doc_id").select("page_id", bad), URL_RULES)
