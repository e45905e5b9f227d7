"""Allow or block URLs by a host and path list, and by rules mined from the URLs it judges.

The list covers part of the web. FP-growth finds token combinations (domain parts, path words,
parameters) that go with its verdicts; rules with enough support and confidence then judge
the remaining URLs. Rules are found through an inverted index: each is filed under its rarest
token, and a URL checks only the rules filed under its own tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.tables import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column | str) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    url = F.col(url) if isinstance(url, str) else url
    rest = F.coalesce(F.regexp_extract(url, "(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def listed_rule(rules: dict[str, str]) -> Column:
    """The longest listed ``host/path`` that fits columns ``host`` and ``path``, or NULL."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, path = rule.partition("/")
        of_host = (F.col("host") == domain) | F.col("host").endswith(f".{domain}")
        fits.append(F.when(of_host & F.col("path").startswith(slash + path), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def url_tokens() -> Column:
    """Distinct tokens of columns ``host``, ``path`` and ``url``; numbers are left out."""
    domain = F.transform(F.split("host", "\\."), lambda x: F.concat(F.lit("host:"), x))
    path = F.transform(F.regexp_extract_all("path", F.lit("\\p{L}+"), 0), lambda x: F.concat(F.lit("path:"), F.lower(x)))
    query = F.regexp_extract_all(F.coalesce("url", F.lit("")), F.lit("[?&]([^=&#]+)"), 1)
    return F.array_sort(F.array_distinct(F.concat(domain, path, F.transform(query, lambda x: F.concat(F.lit("query:"), x)))))


def mine_rules(judged: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules ``tokens`` -> ``verdict`` from rows of ``tokens`` and a known ``verdict``.

    A rule has the given support, as a share of rows, and confidence. A longer rule is pruned
    if a part of it has the same verdict with no less confidence.
    """
    baskets = judged.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = model.associationRules.where(F.get("consequent", F.lit(0)).startswith("verdict:"))
    rules = store(
        found.select(F.array_sort("antecedent").alias("tokens"), F.substring(F.get("consequent", F.lit(0)), 9, 99).alias("verdict"), "confidence", "support"),
        "url-rules",
    )
    parts = rules.select(F.explode("tokens").alias("token"), F.struct("tokens", "verdict", "confidence").alias("part"))
    longer = rules.select("tokens", "verdict", "confidence", F.explode("tokens").alias("token")).join(parts, "token")
    weaker = longer.where(
        (F.size("part.tokens") < F.size("tokens"))
        & (F.col("part.verdict") == F.col("verdict"))
        & (F.col("part.confidence") >= F.col("confidence"))
        & (F.size(F.array_except("part.tokens", "tokens")) == 0)
    )
    return rules.join(weaker.select("tokens", "verdict").distinct(), ["tokens", "verdict"], "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``tokens`` of ``urls`` that rules fit, the verdict of the surest rule.

    Ties in confidence go to the larger support, then to ``block``.
    """
    sets = store(urls.groupBy("tokens").agg(F.count("*").alias("rows")), "token-sets")
    common = sets.select("rows", F.explode("tokens").alias("token")).groupBy("token").agg(F.sum("rows").alias("rows"))
    filed = rules.withColumn("id", F.xxhash64("tokens", "verdict")).select("*", F.explode("tokens").alias("token")).join(common, "token")
    rarest = filed.groupBy("id").agg(F.min_by("token", F.struct("rows", "token")).alias("token"), *(F.first(c).alias(c) for c in ("verdict", "confidence", "support")), F.first("tokens").alias("needed"))
    tried = sets.select("tokens", F.explode("tokens").alias("token")).join(rarest, "token")
    fitting = tried.where(F.size(F.array_except("needed", "tokens")) == 0)
    return fitting.groupBy("tokens").agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("mined"))


def filter_urls(pages: DataFrame, rules: dict[str, str], min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """Judge every URL of ``pages`` (``page_id``, ``url``).

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; a rule fits its host and subdomains
    and paths that start with its own, and the longest wins. Other URLs take the verdict of the
    mined rules, or ``allow`` if none fits. Returns ``page_id``, ``host``, ``path``, ``rule`` (NULL
    if not listed) and ``verdict``. NULL or malformed URLs have no host and are allowed; repeated
    rows are judged alike; other columns are ignored.
    """
    host, path = url_parts("url")
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("rule", listed_rule(rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    urls = store(urls.select("page_id", "host", "path", "rule", url_tokens().alias("tokens"), verdicts[F.col("rule")].alias("listed")), "urls")
    judged = urls.where("listed is not null").select("tokens", F.col("listed").alias("verdict"))
    mined = store(match_rules(urls, mine_rules(judged, min_support, min_confidence)), "url-verdicts")
    return urls.join(mined, "tokens", "left").select("page_id", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict"))
