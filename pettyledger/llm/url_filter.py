"""URL allow and block rules that also hold for a page's aliases.

A rule is a host with the beginning of a path, such as ``example.com/en/``. It fits the host and all
its subdomains, and the longest rule that fits decides. Pages without a rule of their own get the
decision of their aliases: redirects (``refresh``) and canonical links connect urls, and within a
connected group an allow rule of any member comes before a block rule of another. Pages without a
rule or a decided alias are allowed. Relative aliases are resolved against the page's own url.

A null url, or one without ``://``, has an empty host and path, fits no rule and has no aliases.
Repeated rows are judged alike; columns with the names of the results are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pettyledger.llm.components import connected_components

PAGE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A tag that names another url for the page: a canonical link or an immediate redirect.
ALIAS_TAG = r"(?is)<(?:link\b[^>]*\brel\s*=\s*[\"']?canonical\b|meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*>"
ALIAS_URL = r"(?is)\b(?:href|url)\s*=\s*[\"']?\s*([^\s\"'>]+)"


def host_of(url: Column | str) -> Column:
    """The host between ``://`` and the path, query or fragment, with A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column | str) -> Column:
    """The path from after the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, slash, rule_path = rule.partition("/")
        fits.append(F.when(((F.col(host) == rule_host) | F.col(host).endswith(f".{rule_host}"))
                           & F.col(path).startswith(slash + rule_path), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def resource(url: Column | str) -> Column:
    """What identifies a page among aliases: host, path and query, but neither scheme nor fragment."""
    query = F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1)
    found = F.concat(host_of(url), path_of(url), query)
    return F.when(host_of(url) != "", found)


def without_dots(path: Column) -> Column:
    """A path that begins with a slash, without its ``.`` and ``..`` segments."""
    segments = F.split(F.substr(path, F.lit(2)), "/")
    kept = F.aggregate(segments, F.array().cast("array<string>"), lambda done, segment: F.when(segment == ".", done).when(
        segment == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(
        F.concat(done, F.array(segment))))
    ended = F.when(F.element_at(segments, -1).isin(".", ".."), F.concat(kept, F.array(F.lit("")))).otherwise(kept)
    return F.concat(F.lit("/"), F.array_join(ended, "/"))


def resolved(reference: Column | str, url: Column | str) -> Column:
    """The url that a reference in the page ``url`` leads to; null if it leads to no host."""
    reference = F.col(reference) if isinstance(reference, str) else reference
    site = F.concat(F.lit("http://"), host_of(url))
    path = F.regexp_extract(reference, r"^[^?#]*", 0)
    rest = F.regexp_extract(reference, r"[?#].*", 0)
    folder = F.when(path_of(url) == "", F.lit("/")).otherwise(F.regexp_extract(path_of(url), r"^.*/", 0))
    return (F.when(reference.rlike("(?i)^[a-z][a-z0-9+.-]*://"), reference)
            .when(reference.startswith("//"), F.concat(F.lit("http:"), reference))
            .when((reference == "") | (host_of(url) == "") | reference.rlike("(?i)^[a-z][a-z0-9+.-]*:"), None)
            .when(reference.startswith("#"), F.col(url) if isinstance(url, str) else url)
            .when(path == "", F.concat(site, path_of(url), rest))
            .when(path.startswith("/"), F.concat(site, without_dots(path), rest))
            .otherwise(F.concat(site, without_dots(F.concat(folder, path)), rest)))


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Pairs (``resource``, ``alias``) that redirects and canonical links in the pages state."""
    tag = F.explode(F.regexp_extract_all(html, F.lit(ALIAS_TAG), 0))
    tagged = F.lower(html).rlike("canonical|refresh")
    found = pages.where(tagged).select(F.col(url).alias("page"), tag.alias("tag")).select(
        "page", F.regexp_extract("tag", ALIAS_URL, 1).alias("reference"))
    return found.select(resource("page").alias("resource"), resource(resolved("reference", "page")).alias("alias")).where(
        "resource <> alias").distinct()


def judge(pages: DataFrame, links: DataFrame, rules: dict[str, str], url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    ``links`` holds pairs (resource, alias) of urls as :func:`resource` writes them.
    """
    judged = (pages.withColumn("host", host_of(url)).withColumn("path", path_of(url))
              .withColumn("rule", matching_rule("host", "path", rules)))
    decision = F.coalesce(*[F.when(F.col("rule") == r, v) for r, v in rules.items()], F.lit(None).cast("string"))
    # components are found over hashes of the linked urls, so only linked pages take part in joins
    nodes = links.select(F.explode(F.array("resource", "alias")).alias("resource")).distinct()
    classes = connected_components(links.select(F.xxhash64("resource").alias("a"), F.xxhash64("alias").alias("b")))
    classes = nodes.join(classes, F.xxhash64("resource") == F.col("node")).select("resource", "component")
    # aliases count by their own rule even if the pages don't hold them
    spelt = F.concat(F.lit("http://"), "resource")
    ruled = (classes.withColumn("host", host_of(spelt)).withColumn("path", path_of(spelt))
             .withColumn("rule", matching_rule("host", "path", rules)))
    shared = ruled.groupBy("component").agg(F.min(decision).alias("shared"))  # allow sorts before block
    inherited = classes.join(shared, "component").where("shared is not null").select("resource", "shared")
    return (judged.withColumn("resource", resource(url)).join(inherited, "resource", "left")
            .withColumn("verdict", F.coalesce(decision, "shared", F.lit("allow"))).drop("resource", "shared"))


def judge_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path, rule and verdict under the page rules."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    judged = judge(pages.select("page_id", "url"), alias_links(pages), PAGE_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict")
