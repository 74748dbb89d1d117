"""URL verdicts from a short list of host rules, extended by association rules mined from what the list decides.

The URLs that the list covers are labelled by it. FP-growth finds the combinations of URL tokens that go with a label;
rules with enough support and confidence judge the other URLs. These count towards the confidence too, with the verdict
`default`: tokens that are common outside the list say little about why the list blocks. An inverted index from token to
rules finds the rules whose tokens a URL has all. URLs with the same tokens are judged once.

FP-growth is fitted on at most about SAMPLE labelled URLs, chosen by hash; all URLs are judged. A URL that no rule fits
gets the verdict `default`. A null URL, or one without ://, has an empty host and path.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, functions as F

SAMPLE, LEAST_SUPPORT, LEAST_CONFIDENCE = 200_000, 0.01, 0.9
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """Fits `host` and all its subdomains where the URL's path starts with `path`."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _rest(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), _UPPER, _LOWER), F.lit(""))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def listed(rules: list[HostRule], host: Column, path: Column) -> Column:
    """The longest rule that fits: struct<rule, verdict>, null where none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(url: Column, host: Column, path: Column) -> Column:
    """A URL's different tokens in order: host labels, path segments and names of query fields; digits become #."""
    parts = lambda text, by, kind: F.transform(F.split(F.regexp_replace(text, r"\d+", "#"), by), lambda x: F.concat(F.lit(kind), x))
    query = F.regexp_replace(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\??([^#]*)", 1), "=[^&]*", "")
    return F.array_sort(F.array_distinct(F.concat(parts(host, r"\.", "host "), parts(path, "/", "path "), parts(query, "&", "query "))))


def mine(labelled: DataFrame) -> DataFrame:
    """Rules from `labelled` (tokens, verdict): rule id, tokens, verdict, confidence, support, and urls: how many labelled
    URLs have the tokens and the verdict."""
    total = labelled.count()
    share = min(1.0, SAMPLE / max(1, total))
    chance = F.pmod(F.xxhash64("tokens", F.monotonically_increasing_id()), F.lit(1_000_003)) / F.lit(1_000_003)
    baskets = labelled.where(chance < share).select(F.concat("tokens", F.array(F.concat(F.lit("= "), "verdict"))).alias("items"))
    rules = FPGrowth(itemsCol="items", minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(baskets).associationRules
    rules = rules.where(F.col("consequent")[0].startswith("= ") & ~F.exists("antecedent", lambda x: x.startswith("= ")))
    return rules.select(F.xxhash64("antecedent", "consequent").alias("rule_id"), F.col("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 3, 1000).alias("verdict"), "confidence", "support", (F.col("support") * total).alias("urls"))


def match(sets: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """For each of the different token sets in `sets` (tokens, pages), the verdict of the best rule whose tokens it has all.
    The pages count as URLs with the verdict `default`; rules that lose their confidence by them are left out."""
    index = rules.select("rule_id", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    asked = sets.select("tokens", "pages", F.explode("tokens").alias("token"))
    full = asked.join(index, "token").groupBy("tokens", "rule_id").agg(F.count("*").alias("n"), F.first("size").alias("size"), F.first("pages").alias("pages")).where("n = size")
    met = full.groupBy("rule_id").agg(F.sum("pages").alias("pages")).join(rules, "rule_id")
    agreeing = F.col("urls") + F.when(F.col("verdict") == default, F.col("pages")).otherwise(0)
    met = met.withColumn("confidence", agreeing / (F.col("urls") / F.col("confidence") + F.col("pages"))).where(F.col("confidence") >= LEAST_CONFIDENCE)
    full = full.join(met.select("rule_id", F.struct("confidence", F.size("tokens").alias("size"), "support", "verdict").alias("best")), "rule_id")
    return full.groupBy("tokens").agg(F.max("best").alias("best")).select("tokens", F.col("best.verdict").alias("mined"))


def judge(pages: DataFrame, rules: list[HostRule], url: str = "url", default: str = "allow") -> DataFrame:
    """`pages`' own columns in a struct `page`, with host, path, rule (the listed rule, else null) and verdict."""
    rows = pages.select(F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"))
    link = F.col(f"page.`{url}`")
    rows = rows.withColumns({"host": host(link), "path": path(link)})
    rows = rows.withColumn("listed", listed(rules, F.col("host"), F.col("path"))).withColumn("tokens", tokens(link, F.col("host"), F.col("path")))
    mined = mine(rows.where("listed IS NOT NULL").select("tokens", F.col("listed.verdict").alias("verdict")))
    found = match(rows.where("listed IS NULL").groupBy("tokens").agg(F.count("*").alias("pages")), mined, default)
    verdict = F.coalesce("listed.verdict", "mined", F.lit(default))
    return rows.join(found, "tokens", "left").select("page", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"))
