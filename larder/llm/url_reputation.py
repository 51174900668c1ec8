"""URL filtering by fixed rules and, where none fits, by the reputation of the host.

Pages that a rule allows or blocks are labelled outcomes.  A host's share of blocked pages
is estimated with a beta-binomial model whose prior comes from its registered domain,
whose own prior comes from the suffix, so hosts with few labelled pages lean on their
surroundings.  How much they lean is learned from the data: where the hosts of a domain are
alike, its prior weighs much; where they differ, a host's own pages soon outweigh it.  A page is blocked only if the lower bound of its host's share is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import table_path

#: (host, path start, verdict); a rule covers the host and its subdomains.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Labelled pages that a prior weighs as much as, where the data can't tell, and its limits.
PRIOR_PAGES, LEAST_PAGES, MOST_PAGES = 10.0, 1.0, 1000.0
#: Standard deviations between the expected share and its lower bound.
BOUND_WIDTH = 1.64
#: Lowest bound of the blocked share at which a host's pages are blocked.
BLOCK_FROM = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, or null."""
    fits = [
        F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
        for h, p, v in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def shrunk(blocked: Column, pages: Column, prior: Column, weight: Column) -> Column:
    """Expected blocked share after ``pages`` outcomes under a prior worth ``weight`` pages."""
    return (blocked + prior * weight) / (pages + weight)


def prior_weight(groups: DataFrame, parent: str, name: str) -> DataFrame:
    """One row: the pages that a parent's share is worth as a prior for its groups (bad, n).

    This is the beta-binomial moment estimate: the spread of blocked shares between groups of
    one parent, beyond what chance gives groups of their sizes.
    """
    bad, n = F.col("bad"), F.col("n")
    sums = groups.where("n > 0").groupBy(parent).agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum(bad * bad / n).alias("squares"), F.sum(n * n).alias("sizes"), F.count("*").alias("k")
    )
    total = sums.agg(
        F.sum(F.col("squares") - bad * bad / n).alias("between"), F.sum(bad - F.col("squares")).alias("within"),
        F.sum(F.col("k") - 1).alias("groups"), F.sum(n - F.col("k")).alias("pages"), F.sum(n - F.col("sizes") / n).alias("spread"),
    )
    within = F.col("within") / F.col("pages")
    beyond = F.col("between") / F.col("groups") - within
    weight = F.when(beyond > 0, F.least(F.greatest(F.col("spread") / F.col("groups") * within / beyond, F.lit(LEAST_PAGES)), F.lit(MOST_PAGES)))
    known = (F.col("groups") > 0) & (F.col("pages") > 0)
    return total.select(F.when(known, F.coalesce(weight, F.lit(MOST_PAGES))).otherwise(PRIOR_PAGES).alias(name))


def host_reputation(labelled: DataFrame) -> DataFrame:
    """(host, bad_share, bound) from ``labelled`` (host, blocked 0, 1 or null if unlabelled).

    Hosts without labelled pages get their domain's or suffix's share.  The registered domain
    is the last two names of a host and the suffix the last one.
    """
    hosts = labelled.groupBy("host").agg(F.coalesce(F.sum("blocked"), F.lit(0)).alias("bad"), F.count("blocked").alias("n"))
    hosts = hosts.withColumn("domain", F.substring_index("host", ".", -2)).withColumn("suffix", F.substring_index("host", ".", -1))
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    suffixes = domains.groupBy("suffix").agg(shrunk(F.sum("bad"), F.sum("n"), F.lit(0.5), F.lit(PRIOR_PAGES)).alias("suffix_share"))
    # Each weight is a table of one row.
    domains = domains.join(suffixes, "suffix").crossJoin(prior_weight(domains, "suffix", "domain_weight"))
    priors = domains.select("domain", shrunk(F.col("bad"), F.col("n"), F.col("suffix_share"), F.col("domain_weight")).alias("prior"))
    share, weight = F.col("bad_share"), F.col("host_weight")
    return (
        hosts.join(priors, "domain").crossJoin(prior_weight(hosts, "domain", "host_weight"))
        .withColumn("bad_share", shrunk(F.col("bad"), F.col("n"), F.col("prior"), weight))
        .select("host", "bad_share", (share - BOUND_WIDTH * F.sqrt(share * (1 - share) / (F.col("n") + weight + 1))).alias("bound"))
    )


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides; otherwise the host's reputation does.  Urls
    without a host (null, empty or malformed) share the reputation of the empty host.
    """
    parts = pages.select("page_id", "url")
    host, path = host_and_path(F.col("url"))
    parts = parts.select("page_id", host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    labelled = ruled.select("host", (F.col("fit.verdict") == "block").cast("long").alias("blocked"))
    by_host = F.when(F.col("bound") >= BLOCK_FROM, "block").otherwise("allow")
    return ruled.join(host_reputation(labelled), "host", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_host).alias("verdict"), "bad_share"
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every page: page_id, host, path, rule, verdict, bad_share."""
    return judge_urls(spark.read.parquet(table_path(root, "pages")))
