"""Block or allow URLs by a policy's rules and by mined token combinations.

Combinations of URL tokens that go with blocked URLs are counted level by level.
Those with enough blocked URLs, however large the table, and enough confidence
become rules.  They are applied through an
inverted index: each rule is filed under one of its tokens, the rarest, and a
URL is compared only with the rules filed under its own tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.tables import keep

MIN_CONFIDENCE = 0.8
MIN_ROWS = 10
MAX_TOKENS = 3


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as struct (length, rule, verdict), or null.

    A rule like ``example.net/en/`` fits that host and its subdomains where the
    path starts with ``/en/``.
    """
    fits = []
    for rule, verdict in rules.items():
        own_host, slash, own_path = rule.partition("/")
        on_host = (host == own_host) | host.endswith("." + own_host)
        fits.append(F.when(on_host & path.startswith(slash + own_path), F.struct(
            F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits))


def url_tokens(url: Column) -> Column:
    """Distinct runs of two or more letters of a URL, in lower case, without the scheme."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z]+://", "")
    return F.array_distinct(F.regexp_extract_all(rest, F.lit("[a-z]{2,}"), F.lit(0)))


def mine_rules(labelled: DataFrame) -> DataFrame:
    """(tokens, confidence, support) from ``labelled`` (url, blocked).

    ``support`` counts the blocked URLs of a rule.  It needs ``MIN_ROWS``, so
    chance finds don't count.  ``confidence`` is their share in all URLs that
    have the tokens.  A token that only blocked URLs have is a rule by itself,
    and no larger one could be surer.
    """
    counts = [F.sum("urls").alias("urls"), F.sum("support").alias("support")]
    sets = keep(labelled.groupBy(url_tokens(F.col("url")).alias("has")).agg(
        F.count("*").alias("urls"), F.count_if("blocked").alias("support")).withColumn("id", F.monotonically_increasing_id()), "sets")
    each = sets.select("id", "urls", "support", F.explode("has").alias("token"))
    single = keep(each.groupBy("token").agg(*counts).filter(F.col("support") >= MIN_ROWS), "single")
    open_tokens = single.filter(F.col("support") < F.col("urls")).select("token")
    grown = keep(
        each.join(open_tokens, "token").groupBy("id", "urls", "support").agg(F.sort_array(F.collect_list("token")).alias("has"))
        .groupBy("has").agg(*counts), "open").withColumn("token", F.explode("has")).withColumn("tokens", F.array("token"))
    found = single.select(F.array("token").alias("tokens"), "urls", "support")
    for _ in range(1, MAX_TOKENS):
        grown = (grown.withColumn("token", F.explode(F.filter("has", lambda t: t > F.col("token"))))
                 .withColumn("tokens", F.array_append("tokens", F.col("token"))))
        found = found.union(grown.groupBy("tokens").agg(*counts).filter(F.col("support") >= MIN_ROWS))
    return found.withColumn("confidence", F.col("support") / F.col("urls")).filter(
        F.col("confidence") >= MIN_CONFIDENCE).select("tokens", "confidence", "support")


def match_rules(urls: DataFrame, mined: DataFrame) -> DataFrame:
    """(url, tokens, confidence): the best mined rule of each URL that has one."""
    sets = urls.select("url").distinct().withColumn("has", url_tokens(F.col("url")))
    uses = mined.select(F.explode("tokens").alias("token"), "support").groupBy("token").agg(F.max("support").alias("common"))
    index = keep(
        mined.withColumn("token", F.explode("tokens")).join(uses, "token")
        .groupBy("tokens", "confidence", "support").agg(F.min(F.struct("common", "token")).token.alias("token")), "index")
    return (
        sets.withColumn("token", F.explode("has")).join(index, "token")
        .filter(F.size(F.array_intersect("has", "tokens")) == F.size("tokens"))
        .groupBy("url").agg(F.max(F.struct("confidence", "support", "tokens")).alias("best"))
        .select("url", "best.tokens", "best.confidence")
    )


def judge_urls(pages: DataFrame, rules: dict[str, str], seed_words: tuple[str, ...]) -> DataFrame:
    """(page_id, host, path, rule, verdict, tokens, confidence) for every row.

    ``rules`` maps ``host/path`` to ``block`` or ``allow`` and comes first.
    Other URLs are blocked when their host holds one of ``seed_words`` or a mined
    rule fits (then ``tokens`` names it) and allowed otherwise.  The mining learns
    from the URLs that a rule or a seed word blocks.  Null URLs and those without
    ``://`` have empty host and path and are allowed.
    """
    url = F.col("url").cast("string")
    rows = keep(
        pages.select("page_id", url.alias("url"), host_of(url).alias("host"), path_of(url).alias("path"))
        .withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
        .withColumn("seeded", F.arrays_overlap(F.split("host", r"[.\-]"), F.array(*map(F.lit, seed_words)))), "urls")
    mined = keep(mine_rules(rows.select("url", (F.col("seeded") | F.coalesce(F.col("fit.verdict") == "block", F.lit(False))).alias("blocked"))), "rules")
    matched = keep(match_rules(rows.filter("fit is null"), mined), "matched")
    return (
        rows.join(matched, "url", "left")
        .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                F.coalesce("fit.verdict", F.when(F.col("seeded") | F.col("tokens").isNotNull(), "block").otherwise("allow")).alias("verdict"),
                F.when(F.col("fit").isNull(), F.col("tokens")).alias("tokens"),
                F.when(F.col("fit").isNull(), F.col("confidence")).alias("confidence"))
    )
