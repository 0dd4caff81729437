"""URL verdicts from rules and, where no rule fits, from host reputation.

Labelled page outcomes are counted per host and shrunk through beta-binomial
priors: a host starts from what the other hosts of its registered domain did, a
domain from the others of its suffix, a suffix from the other suffixes. A host
is blocked when even the lower bound of its blocked rate is high.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from textmine.session import stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Second-level labels under which names are registered one label deeper.
_SHARED_SECOND = ["ac", "co", "com", "edu", "gov", "net", "org"]


def url_host(url: str = "url") -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null or without ``://``."""
    found = F.regexp_extract(url, r"^[\s\S]*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _UPPER.lower()), F.lit(""))


def url_path(url: str = "url") -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^[\s\S]*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: str, path: str, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path`` prefixes) that fits: on its host
    and all subdomains, where the path starts with the rule's. Else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        on_host = (F.col(host) == name) | F.col(host).endswith(f".{name}")
        fits.append(F.when(on_host & F.col(path).startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _labels(host: str) -> tuple[Column, Column]:
    """Registered domain and suffix of a host name."""
    parts = F.split(host, r"\.")
    n = F.size(parts)
    deep = (n >= 3) & (F.length(F.element_at(parts, -1)) == 2) & \
        F.get(parts, n - 2).isin(_SHARED_SECOND)
    own = F.when(deep, 3).otherwise(2)
    return (F.array_join(F.slice(parts, F.greatest(n - own + 1, F.lit(1)), own), "."),
            F.array_join(F.slice(parts, F.greatest(n - own + 2, F.lit(1)), own - 1), "."))


def _agreement(groups: DataFrame) -> float:
    """How many outcomes a group's siblings are worth as its prior, by the
    method of moments: much where groups agree, little where they differ."""
    row = groups.where("seen > 0").agg(
        (F.sum("bad") / F.sum("seen")).alias("m"), F.sum("seen").alias("n"), F.count("*").alias("g"),
        (F.sum(F.col("bad") * F.col("bad") / F.col("seen")) / F.sum("seen")).alias("q")).first()
    if not row["n"]:
        return 1.0
    noise = row["m"] * (1 - row["m"])
    between = row["q"] - row["m"] ** 2 - noise * row["g"] / row["n"]
    return min(max(noise / between - 1, 1.0), 1000.0) if between > 0 else 1000.0


def _with_prior(groups: DataFrame, parents: DataFrame, parent: str, agreement: float) -> DataFrame:
    """Add each group's beta prior: its mean ``p`` and its ``worth`` in outcomes.

    The parent's own prior is narrowed by the rates of the group's siblings. A
    sibling counts as one outcome at most, however many pages it has, and the
    group itself does not count, so no outcome is used twice.
    """
    weight = F.col("seen") / (F.col("seen") + 1)
    rated = groups.withColumn("w", weight).withColumn("wr", F.col("bad") / (F.col("seen") + 1))
    sums = rated.groupBy(parent).agg(F.sum("w").alias("all_w"), F.sum("wr").alias("all_wr"))
    known = F.col("above_worth") + F.col("all_w") - F.col("w")
    mean = (F.col("above_p") * F.col("above_worth") + F.col("all_wr") - F.col("wr")) / known
    above = parents.select(parent, F.col("p").alias("above_p"), F.col("worth").alias("above_worth"))
    return (rated.join(sums.join(above, parent), parent)
            .select(*groups.columns, mean.alias("p"), F.least(known, F.lit(agreement)).alias("worth")))


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, bad_rate, bad_floor`` from columns ``host, bad, seen`` (blocked
    and labelled pages, one row a host; hosts without labelled pages stand by
    their relatives).

    Before any outcome, every rate is as likely as any other. Suffixes inform
    each other, the domains of a suffix each other, and so do the hosts of a
    domain. ``bad_floor`` is the posterior mean less ``z`` posterior deviations,
    so it is high only where there is much evidence.
    """
    domain, suffix = _labels("host")
    hosts = stored(outcomes.select("host", domain.alias("domain"), suffix.alias("suffix"), "bad", "seen"),
                   "host_outcomes")
    add_up = (F.sum("bad").alias("bad"), F.sum("seen").alias("seen"))
    domains = hosts.groupBy("domain", "suffix").agg(*add_up)
    suffixes = domains.groupBy("suffix").agg(*add_up).withColumn("root", F.lit(0))
    root = hosts.sparkSession.range(1).select(
        F.lit(0).alias("root"), F.lit(0.5).alias("p"), F.lit(2.0).alias("worth"))
    by_suffix = _with_prior(suffixes, root, "root", _agreement(suffixes))
    by_domain = _with_prior(domains, by_suffix, "suffix", _agreement(domains))
    by_host = _with_prior(hosts, by_domain, "domain", _agreement(hosts))
    evidence = F.col("seen") + F.col("worth")
    mean = F.col("bad_rate")
    return (by_host.select("host", evidence.alias("evidence"),
                           ((F.col("bad") + F.col("p") * F.col("worth")) / evidence).alias("bad_rate"))
            .select("host", "bad_rate",
                    (mean - z * F.sqrt(mean * (1 - mean) / (F.col("evidence") + 1))).alias("bad_floor")))


def judge_urls(pages: DataFrame, block: Sequence[str], allow: Sequence[str],
               limit: float = 0.5) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_rate`` of every page.

    The longest fitting rule decides. Pages decided by a rule for whole hosts
    are the labelled outcomes from which hosts get their reputation; a rule for
    one path says nothing about a host's other pages. Any other page is blocked
    when its host's ``bad_floor`` exceeds ``limit``. A null url, or
    one without ``://``, has the empty host, judged like any other. Rules are
    part of the plan, so they should number in the hundreds at most.
    """
    judged = (pages.select("page_id", url_host().alias("host"), url_path().alias("path"))
              .withColumn("rule", rule_for("host", "path", [*block, *allow])))
    blocked = reduce(lambda a, b: a | b, (F.col("rule") == r for r in block), F.lit(False))
    whole_host = F.coalesce(F.col("rule").endswith("/") & (F.instr("rule", "/") == F.length("rule")), F.lit(False))
    by_host = judged.groupBy("host").agg(F.count_if(whole_host & blocked).alias("bad"),
                                         F.count_if(whole_host).alias("seen"))
    verdict = F.when(F.when(F.col("rule").isNotNull(), blocked)
                     .otherwise(F.col("bad_floor") > limit), "block").otherwise("allow")
    return (judged.join(host_reputation(by_host), "host")
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "bad_rate"))
