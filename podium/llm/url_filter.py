"""URL filters: rules for hosts and paths, and a verdict by links where no rule fits.

Rules name a host and the beginning of a path. Hosts without a rule are judged by
the company they keep: trust flows from pages that rules allow along their links,
distrust flows from pages that rules block back to the hosts that link to them.
Both are personalised PageRanks over the links between hosts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.scratch import saved

#: Each of the two flows starts with this much in total. Whole numbers add up alike in any order.
MASS = 10**15

#: The host of a link to another site: an address with a host in a href attribute.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s<>\\]+)"""


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """A short list of rules (verdict, host, path) as a table; long lists are better read from storage."""
    rows = [F.struct(*[F.lit(part).alias(name) for part, name in zip(rule, ("verdict", "host", "path"))]) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What lies between the first :// and the next /, ? or #, and the path from there to ? or #.

    Both are empty for NULL and for text without ://.
    """
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(lower_ascii(host), F.lit("")), F.coalesce(path, F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """source, target, pages: from how many pages of one host links lead to another host."""
    host, _ = host_and_path(F.col("url"))
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1)), lower_ascii))
    links = pages.select(host.alias("source"), F.explode(targets).alias("target"))
    return links.where("source != '' and source != target").groupBy("source", "target").agg(F.count("*").alias("pages"))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """host and fits: the rules for a host and the domains above it, longest first.

    Of rules of equal length, the one with the longer host comes first, then blocking ones.
    """
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rule = F.struct((-F.length(F.concat("above", "path"))).alias("length"), (-F.length("above")).alias("host_length"),
                    (F.col("verdict") != "block").alias("allows"), F.col("path"), F.concat("above", "path").alias("rule"),
                    F.col("verdict"))
    return (hosts.select("host", F.explode(above).alias("above")).join(rules.withColumnRenamed("host", "above"), "above")
            .groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("fits")))


def judge(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add rule and verdict of the longest rule that fits host and path; NULL where none does."""
    # A table of its own, so that Spark can split a host with very many pages when it joins them.
    known = saved(rules_by_host(urls.select("host").distinct(), rules), "host-rules")
    fit = F.get(F.filter("fits", lambda rule: F.startswith(F.col("path"), rule["path"])), F.lit(0))
    return (urls.join(known, "host", "left").withColumn("fit", fit)
            .select(*urls.columns, F.col("fit.rule").alias("rule"), F.col("fit.verdict").alias("verdict")))


def flows(seeds: DataFrame, links: DataFrame, follow: float, rounds: int) -> DataFrame:
    """host, trust and distrust that reach each host through links, in parts of MASS.

    `seeds` has host, kind (trust or distrust) and pages. In each round a host
    passes the share `follow` of what it just received to its neighbours, by the
    number of pages that link. What a host starts with isn't in its result: a rule
    for some pages of a host says nothing on the others.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "pages")
    ways = ways.unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "pages"))
    sums = ways.groupBy("kind", "host").agg(F.sum("pages").alias("all_pages"))
    ways = saved(ways.join(sums, ["kind", "host"]).select("kind", "host", "next", (F.col("pages") / F.col("all_pages")).alias("share")), "ways")

    total = seeds.groupBy("kind").agg(F.sum("pages").alias("all_pages"))
    moving = seeds.join(total, "kind").select("kind", "host", F.floor(MASS * (1 - follow) * F.col("pages") / F.col("all_pages")).alias("mass"))
    received = []
    for _ in range(rounds):
        passed = F.floor(F.col("mass") * follow * F.col("share"))
        moving = saved(moving.join(ways, ["kind", "host"]).groupBy("kind", F.col("next").alias("host"))
                       .agg(F.sum(passed).alias("mass")).where("mass > 0"), "moving")
        received.append(moving)
        if moving.isEmpty():
            break
    return reduce(DataFrame.unionByName, received).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "trust", F.col("mass")).otherwise(0)).alias("trust"),
        F.sum(F.when(F.col("kind") == "distrust", F.col("mass")).otherwise(0)).alias("distrust"))


def url_verdicts(pages: DataFrame, rules: DataFrame, follow: float = 0.85, rounds: int = 12) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block).

    `rules` has verdict (allow or block), host and path. A rule fits its host and
    all subdomains, if the page's path starts with the rule's; the longest wins.
    `rule` is its host and path.

    Where no rule fits, `rule` is NULL and the host is judged: it is blocked if more
    distrust reaches it than trust and the average host's distrust together. So
    hosts that no link connects with a blocked page are allowed. Hosts that pages
    link to count with their front page, even if none of their pages is in the table.

    NULL and malformed URLs have an empty host and path, which no rule fits, and are
    allowed. Repeated rows give repeated results, and count repeatedly as links. Other columns are ignored. An
    empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    links = saved(host_links(pages), "links")
    judged = saved(judge(pages.select("page_id", host.alias("host"), path.alias("path")), rules), "judged")
    fronts = judge(links.select(F.col("target").alias("host"), F.lit("/").alias("path")).distinct(), rules)
    ruled = judged.select("host", "verdict").unionByName(fronts.select("host", "verdict")).where("verdict is not null")
    kind = F.when(F.col("verdict") == "allow", "trust").otherwise("distrust")
    seeds = ruled.groupBy("host", kind.alias("kind")).agg(F.count("*").alias("pages"))

    hosts = judged.select("host").distinct().agg(F.greatest(F.count("*"), F.lit(1)).alias("hosts"))
    reached = flows(seeds, links, follow, rounds)
    average = reached.agg(F.coalesce(F.sum("distrust"), F.lit(0)).alias("distrust")).scalar() / hosts.scalar()
    blocked = reached.where(F.col("distrust") > F.col("trust") + average)
    return (judged.join(blocked.select("host", F.lit("block").alias("by_links")), "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict")))
