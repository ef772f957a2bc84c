"""Judge page addresses by host and path rules, and carry blocks over to redirected copies.

Pages are joined into one component when one redirects to the other or names it as its canonical
address. A page that no rule fits takes the block of any address in its component; a rule that
allows a page holds for that page whatever its component says.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ohlcspark.llm.graph import connected_components

CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(addresses: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Add ``rule`` and ``rule_verdict`` to rows with ``host`` and ``path``; null where none fits.

    Rules are (``host/path``, ``allow`` or ``block``) pairs. One fits its host and all subdomains
    if the path starts with the rule's; the longest wins, and of two equal ones the one that
    allows. Every dot-separated ending of a host is looked up, so the cost does not depend on the
    number of rules.
    """
    rules = sorted(rules)
    if not rules:
        return addresses.withColumns({"rule": F.lit(None).cast("string"), "rule_verdict": F.lit(None).cast("string")})
    book = {}
    for rule, verdict in rules:
        name, slash, rest = rule.partition("/")
        book.setdefault(name, []).append((slash + rest, rule, verdict))
    listed = F.create_map(*[x for name, found in book.items() for x in (F.lit(name), F.array(*[
        F.struct(F.lit(len(rule)).alias("size"), F.lit(verdict == "allow").alias("first"), F.lit(start).alias("start"),
                 F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for start, rule, verdict in found]))])
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    near = F.flatten(F.filter(F.transform(endings, lambda e: F.try_element_at(listed, e)), lambda r: r.isNotNull()))
    best = F.array_max(F.filter(near, lambda r: F.startswith(F.col("path"), r["start"])))
    return addresses.withColumn("_best", best).select("*", "_best.rule", F.col("_best.verdict").alias("rule_verdict")).drop("_best")


def resolve(target: Column, url: Column) -> Column:
    """The full address that ``target`` means on the page ``url``; null if it names no page.

    A target with a scheme stays as it is. Others take from the page what they lack: scheme, host,
    folder or, if only a query or fragment is given, the path. ``.`` and ``..`` steps are followed.
    """
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    given = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.regexp_extract(path(url), r"(?s)^(.*/)", 1)
    full = F.when(F.startswith(given, F.lit("/")), given).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), given))
    steps = F.split(F.regexp_replace(full, r"(^|/)(\.\.?)$", "$1$2/"), "/")
    walked = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done)
        .otherwise(F.concat(done, F.array(step)))))
    query = F.when(F.startswith(rest, F.lit("?")), "").otherwise(F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1))
    return (F.when(target.rlike("^[a-zA-Z][a-zA-Z0-9+.-]*:"), F.when(target.contains("://"), target))
            .when((target == "") | (root == ""), None)
            .when(F.startswith(target, F.lit("//")), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
            .when(given == "", F.concat(root, path(url), query, rest))
            .otherwise(F.concat(root, F.lit("/"), F.array_join(walked, "/"), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirect and canonical links that the pages' own HTML states: (url, target)."""
    stated = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    found = pages.select("url", F.explode(stated).alias("target")).filter("target != ''")
    return found.select("url", resolve(F.col("target"), F.col("url")).alias("target")).filter("target is not null")


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], links: DataFrame) -> DataFrame:
    """Verdict of every page: (page_id, url, host, path, rule, verdict).

    ``pages`` has page_id and url, ``links`` (url, target) pairs of equivalent addresses. A page's own
    rule decides. Without one it is blocked if a rule blocks any address of its component, else
    allowed. A null url has an empty host, fits no rule and is allowed.
    """
    rules = list(rules)
    members = connected_components(links, "url", "target")
    named = members.select("*", host(F.col("node")).alias("host"), path(F.col("node")).alias("path"))
    blocked = apply_rules(named, rules).filter("rule_verdict = 'block'").select("component").distinct()
    tainted = members.join(blocked, "component").select(F.col("node").alias("url"), F.lit("block").alias("inherited"))
    judged = apply_rules(pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")), rules)
    return judged.join(tainted, "url", "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("rule_verdict", "inherited", F.lit("allow")).alias("verdict"))
