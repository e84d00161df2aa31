"""URL filtering by listed rules and by the reputation of hosts.

Pages whose outcome is known (good or bad) speak for their host. A host with few
such pages leans on its registered domain, a domain on its public suffix, a
suffix on all pages: each level is the beta prior of the one below, as strong as
the differences between the groups of that level justify. A host is blocked only
if even the lower bound of its posterior share of bad pages is too high.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .texts import python_column, written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Common suffixes of two labels under which the public registers names. Under any that is not listed, unrelated
#: sites count as one domain; give the lines of the full public suffix list where that matters.
COMMON_SUFFIXES = ("ac.uk", "co.in", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "com.tr", "gov.uk", "org.uk")


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[tuple[str, str]], host: Column, path: Column) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, both NULL if none fits.

    A rule ``("example.com/en/", "block")`` fits its host and all subdomains,
    on paths that start with its own. The list is part of the plan, so it
    should stay short.
    """
    rule = verdict = F.lit(None).cast("string")
    for text, action in sorted(rules, key=lambda r: len(r[0])):  # the longest is tested first
        domain, _, start = text.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(f"/{start}")
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def split_host(host: str, suffixes: Collection[str]) -> tuple[str, str]:
    """Registered domain and public suffix of a host.

    ``suffixes`` has rules as the public suffix list writes them: ``co.uk``,
    ``*.ck`` for all names under ck, ``!www.ck`` for an exception. The longest
    fitting rule decides; without one, the last label is the suffix.
    """
    labels = host.split(".")
    first = len(labels) - 1
    for i in range(len(labels)):
        name, above = ".".join(labels[i:]), ".".join(labels[i + 1 :])
        if f"!{name}" in suffixes:
            first = i + 1
            break
        if name in suffixes or f"*.{above}" in suffixes:
            first = i
            break
    return ".".join(labels[max(0, first - 1) :]), ".".join(labels[first:])


def _prior_strength(groups: DataFrame) -> float:
    """How many pages a prior is worth, from how much the groups' shares of bad pages differ.

    The intraclass correlation r of a beta-binomial model gives a + b = 1/r - 1.
    """
    share = F.col("bad") / F.col("n")
    s = groups.where("n > 0").agg(
        F.count("*").alias("k"), F.sum("n").alias("n"), F.sum("bad").alias("bad"),
        F.sum(F.col("n") * F.col("n")).alias("nn"), F.sum(F.col("bad") * share).alias("bs"),
    ).first()
    if s["k"] < 2 or s["n"] <= s["k"]:
        return 10.0
    mean = s["bad"] / s["n"]
    between = max(0.0, s["bs"] - s["n"] * mean * mean) / (s["k"] - 1)
    within = max(1e-9, s["bad"] - s["bs"]) / (s["n"] - s["k"])
    size = (s["n"] - s["nn"] / s["n"]) / (s["k"] - 1)
    r = (between - within) / (between + (size - 1) * within)
    return min(1000.0, max(2.0, 1 / r - 1)) if r > 0 else 1000.0


def host_reputation(outcomes: DataFrame, suffixes: Collection[str] = COMMON_SUFFIXES) -> DataFrame:
    """``host, n, bad, share, lower, upper`` from rows of ``host`` and ``bad``.

    ``bad`` is 1 or 0, or NULL for a page whose outcome is unknown. The bounds
    hold the posterior share of bad pages with about 90 % probability.
    ``suffixes`` are the rules of :func:`split_host`.
    """
    rules = frozenset(suffixes)

    def split(hosts):
        return [dict(zip(("domain", "suffix"), split_host(h, rules))) for h in hosts]

    by_host = written(
        outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
        .select("host", python_column("domain string, suffix string", split)("host").alias("parts"), "n", "bad")
        .select("host", "parts.*", "n", "bad"),
        "host-outcomes",
    )
    sums = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    by_domain = by_host.groupBy("suffix", "domain").agg(*sums)
    by_suffix = by_host.groupBy("suffix").agg(*sums)
    total = by_host.agg(*sums).first()
    level = F.lit((total["bad"] or 0) / total["n"] if total["n"] else 0.0)

    def shrunk(prior: Column, groups: DataFrame) -> tuple[Column, Column]:
        strength = _prior_strength(groups)
        size = F.col("n") + strength
        return (F.col("bad") + prior * strength) / size, size

    suffixes = by_suffix.select("suffix", shrunk(level, by_suffix)[0].alias("prior"))
    domains = by_domain.join(suffixes, "suffix").select("domain", shrunk(F.col("prior"), by_domain)[0].alias("prior"))
    share, size = shrunk(F.col("prior"), by_host)
    spread = 1.645 * F.sqrt(share * (1 - share) / (size + 1))
    return by_host.join(domains, "domain").select(
        "host", "n", "bad", share.alias("share"),
        F.greatest(F.lit(0.0), share - spread).alias("lower"), F.least(F.lit(1.0), share + spread).alias("upper"),
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], max_bad_share: float = 0.5, suffixes: Collection[str] = COMMON_SUFFIXES
) -> DataFrame:
    """``page_id, host, path, rule, verdict, bad_share`` for each row of ``pages`` (page_id, url, bad).

    The longest fitting rule decides; without one, a page is blocked if its
    host's share of bad pages lies above ``max_bad_share`` beyond doubt. A NULL
    url, or one without ``://``, has an empty host and path, and such pages
    share a reputation. ``suffixes`` tell which hosts belong to one domain, by
    the rules of :func:`split_host`. Rows with a repeated or NULL ``page_id`` keep a row
    each. Other columns are not read.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "bad")
    # Written first: Spark then knows its size, and broadcasts it or splits the rows of a large host.
    reputation = written(host_reputation(parts.select("host", "bad"), suffixes), "host-reputation")
    rule, verdict = matching_rule(rules, F.col("host"), F.col("path"))
    return parts.join(reputation.select("host", "share", "lower"), "host", "left").select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("lower") > max_bad_share, "block").otherwise("allow")).alias("verdict"),
        F.col("share").alias("bad_share"),
    )
