"""Allow and block rules for page addresses, with decisions carried to aliases.

A rule names a host and the start of a path (``example.org/es/``) and fits the
host and its subdomains; the longest fitting rule decides.  Pages without a
rule of their own get the decision of their aliases: addresses tied to them by
redirects or canonical links, directly or through others.  An address that a
rule allows stays allowed whatever its aliases are; every other alias of a
blocked address is blocked.

Everything is made of DataFrame functions.  Page bodies are read once to find
their links and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.operators.components import components
from wordloom.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"

RULES = [("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW), ("com/de/", BLOCK)]

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ATTRIBUTE = r"""(?is)\b%s\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """The address a server sees: scheme and host in lower case, no fragment."""
    parts = r"(?s)^(.*?://[^/?#]*)([^#]*)"
    return F.concat(F.translate(F.regexp_extract(url, parts, 1), _UPPER, _LOWER), F.regexp_extract(url, parts, 2))


def _attribute(tag: Column, name: str) -> Column:
    pattern = _ATTRIBUTE % name
    return F.concat(*(F.regexp_extract(tag, pattern, k) for k in (1, 2, 3)))


def canonical_link(html: Column) -> Column:
    """The target of a page's first canonical link, or null."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<link\b[^>]*>"), F.lit(0))
    tag = F.get(F.filter(tags, lambda t: F.lower(_attribute(t, "rel")).rlike(r"(^|\s)canonical(\s|$)")), F.lit(0))
    return F.nullif(F.trim(_attribute(tag, "href")), F.lit(""))


def refresh_target(html: Column) -> Column:
    """Where a page's first refresh tag sends its readers, or null."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<meta\b[^>]*>"), F.lit(0))
    tag = F.get(F.filter(tags, lambda t: F.lower(F.trim(_attribute(t, "http-equiv"))) == "refresh"), F.lit(0))
    return F.nullif(F.trim(F.regexp_extract(_attribute(tag, "content"), r"(?i)\burl\s*=\s*['\"]?([^'\"]*)", 1)), F.lit(""))


def resolved(target: Column, base: Column) -> Column:
    """``target`` as an absolute address on the page ``base``; dot segments stay as they are."""
    origin = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(base, r"(?s)^.*?://[^/?#]*(/(?:[^?#]*/)?)", 1)
    folder = F.when(folder == "", "/").otherwise(folder)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(F.regexp_extract(base, r"(?s)^([^?#]*)", 1), target))
        .otherwise(F.concat(origin, folder, target))
    )


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, path, rule, verdict): the longest rule that fits each distinct host and path.

    ``rules`` has (rule, verdict).  Hosts meet the rules by equal host
    endings, so the work does not grow with the number of rules.
    """
    split = rules.filter("rule is not null").select(
        F.regexp_extract("rule", r"(?s)^([^/]*)", 1).alias("ending"),
        F.regexp_extract("rule", r"(?s)^[^/]*(.*)", 1).alias("start"), "rule", "verdict",
    ).withColumn("ending", F.translate("ending", _UPPER, _LOWER))
    labels = split.agg(F.max(F.size(F.split("ending", r"\.")))).first()[0] or 0
    if not labels:
        return addresses.select("host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict")).limit(0)
    endings = F.array_distinct(F.array(*(F.substring_index("host", ".", -k) for k in range(1, labels + 1))))
    found = (
        addresses.select("host", "path").distinct().withColumn("ending", F.explode(endings))
        .join(split, "ending").filter(F.col("path").startswith(F.col("start")))
    )
    best = F.max(F.struct(F.length("rule").alias("size"), F.col("verdict") == ALLOW, "rule", "verdict")).alias("best")
    return found.groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict")


def judge_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None, id_col: str = "page_id",
    url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """(id, host, path, rule, verdict) for each row of ``pages``.

    ``redirects`` may add known redirects as (source, target) addresses.  A
    null address, or one without ``://``, has an empty host and path, no rule
    and no aliases, and is allowed.  If two rules are equally long, allow wins.
    """
    url = F.col(url_col)
    seen = pages.select(
        F.col(id_col).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"),
        F.array_compact(F.array(canonical_link(F.col(html_col)), refresh_target(F.col(html_col)))).alias("targets"),
        url.alias("url"),
    )
    links = seen.filter("size(targets) > 0 and address != ''").select(
        "address", F.explode("targets").alias("target"), "url"
    ).select(F.col("address").alias("a"), address_of(resolved(F.col("target"), F.col("url"))).alias("b"))
    if redirects is not None:
        links = links.union(redirects.select(address_of(F.col("source")), address_of(F.col("target"))))
    aliases = components(links.filter("a != '' and b != ''"))
    named = aliases.select("node", "component", host_of(F.col("node")).alias("host"), path_of(F.col("node")).alias("path"))
    own = fitting_rules(seen.select("host", "path").union(named.select("host", "path")), rules)
    blocked = named.join(own.filter(F.col("verdict") == BLOCK), ["host", "path"]).select("component").distinct()
    reached = aliases.join(blocked, "component").select(F.col("node").alias("address"), F.lit(BLOCK).alias("carried"))
    judged = seen.drop("targets", "url").join(own, ["host", "path"], "left").join(reached, "address", "left")
    verdict = F.coalesce("verdict", "carried", F.lit(ALLOW))
    return judged.select(F.col("id").alias(id_col), "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every stored page by ``RULES``, its links and its aliases."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return judge_pages(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
