"""Which pages a corpus may use, by rules on their urls.

Two kinds of rules decide. Site rules name a host and the start of a path, as ``example.com/en/``;
they hold for the host and its subdomains, and the longest that fits wins. Where none fits, patterns
decide: they match anywhere in the url, whatever the case. In a pattern ``*`` stands for any
characters and ``^`` for an edge of a word, that is a character other than a letter or digit, or an end of
the url. An ``allow`` pattern is an exception and beats all ``block`` patterns.

Testing every url with every rule would cost their product. So each rule is filed under the one of its
words that the fewest urls have, and a url is only tested with the rules filed under its own words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_EDGE = r"(?:^|\z|[^A-Za-z0-9])"


def _lower(text: Column) -> Column:
    """A-Z to a-z; all other characters stay, as in case-insensitive patterns."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def _escaped(text: Column, special: str = "") -> Column:
    """``text`` as a regular expression that matches it, but for the ``special`` characters."""
    return F.regexp_replace(text, f"([^A-Za-z0-9{special}])", r"\\$1")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, in lower case, and the path up to a query or fragment; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def _compiled(site_rules: DataFrame, patterns: DataFrame) -> DataFrame:
    """``rule, site, allow, rank, regex, words`` of all rules.

    ``words`` are those that a matching url surely has: runs of letters and digits with both edges in the rule.
    """
    host, path = F.regexp_extract("rule", "(?s)^([^/]*)(.*)$", 1), F.regexp_extract("rule", "(?s)^([^/]*)(.*)$", 2)
    sites = site_rules.select(
        "rule",
        F.lit(True).alias("site"),
        (F.col("action") == "allow").alias("allow"),
        F.array(F.length("rule"), F.length(host)).alias("rank"),
        F.concat(F.lit(r"(?s)^(?:[^/]*\.)?"), _escaped(_lower(host)), F.lit(r"(?=/|\z)"), _escaped(path)).alias("regex"),
        F.concat(F.lit("."), "rule").alias("literal"),
    )
    # each part between wildcards is sought once, from the end of the one before, so long urls take linear time
    parts = F.replace(F.replace(_escaped(F.col("rule"), "*^"), F.lit("*"), F.lit(")(?>.*?")), F.lit("^"), F.lit(WORD_EDGE))
    others = patterns.select(
        "rule",
        F.lit(False).alias("site"),
        (F.col("action") == "allow").alias("allow"),
        F.array(F.lit(0), F.lit(0)).alias("rank"),
        F.concat(F.lit(r"(?si)\A(?>.*?"), parts, F.lit(")")).alias("regex"),
        F.col("rule").alias("literal"),
    )
    words = F.regexp_extract_all(_lower(F.col("literal")), F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), F.lit(0))
    return sites.union(others).where("rule <> ''").withColumn("words", F.array_distinct(words)).drop("literal").distinct()


def _filed(rules: DataFrame, url_words: DataFrame) -> DataFrame:
    """The rules with the ``word`` under which each is filed; it is empty for a rule without a whole word."""
    wanted = rules.select(F.explode("words").alias("word")).distinct()
    counts = url_words.join(wanted, "word").groupBy("word").agg(F.count("*").alias("urls"))
    key = ["rule", "site", "allow", "rank", "regex"]
    return (
        rules.select(*key, F.explode_outer("words").alias("word"))
        .join(counts, "word", "left")
        .groupBy(key)
        .agg(F.min_by("word", F.struct(F.coalesce("urls", F.lit(0)), "word")).alias("word"))
        .withColumn("word", F.coalesce("word", F.lit("")))
    )


def filter_urls(pages: DataFrame, site_rules: DataFrame, patterns: DataFrame) -> DataFrame:
    """Per row of ``pages``: ``page_id, host, path, rule, verdict, pattern``.

    Both rule tables have the columns ``rule`` and ``action`` (``allow`` or ``block``); null and empty rules
    are ignored. ``rule`` is the site rule that decided, ``pattern`` the pattern that did where no site rule fits;
    if neither fits, the page is allowed. Of equally long site rules the one with the longer host
    wins, of equal rules the ``allow``. A null or malformed url has an empty host and path. Each row is judged by
    itself, so repeated pages and missing ids do no harm.
    """
    host, path = host_and_path(F.col("url"))
    words = F.split(_lower(F.coalesce("url", F.lit(""))), "[^a-z0-9]+")
    urls = saved(
        pages.select(F.monotonically_increasing_id().alias("row"), "page_id", F.coalesce("url", F.lit("")).alias("url"), host.alias("host"), path.alias("path")),
        "page-urls",
    )
    url_words = urls.select("row", "url", "host", "path", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), words))).alias("word"))
    index = saved(_filed(_compiled(site_rules, patterns), url_words), "url-rules")
    subject = F.when(F.col("site"), F.concat("host", "path")).otherwise(F.col("url"))
    best = (
        url_words.join(index, "word")
        .where(F.regexp_like(subject, F.col("regex")))
        .groupBy("row")
        .agg(F.max(F.struct("site", "rank", "allow", "rule")).alias("best"))
    )
    return urls.join(best, "row", "left").select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.site"), F.col("best.rule")).alias("rule"),
        F.when(F.coalesce("best.allow", F.lit(True)), "allow").otherwise("block").alias("verdict"),
        F.when(~F.col("best.site"), F.col("best.rule")).alias("pattern"),
    )
