"""Allowing and blocking URLs by many pattern rules, indexed by their rarest token.

A rule is ``host/path``: it fits its host, all subdomains and every path that starts with
its own; ``*`` stands for any characters. Every whole run of letters and digits in a rule
must occur as such a run in a URL that the rule fits. Each rule is filed under the one of
its tokens that the URLs hold least often. A URL's tokens fetch the rules filed under them,
and only those are tried as regular expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.rows import free_name

#: Whole tokens in hosts of adult, advertising and spam sites, blocked where no rule fits.
BLOCKED_TOKENS = (
    "adult", "adults", "escort", "escorts", "hentai", "milf", "nude", "nudes", "porn", "porno", "sex", "sexy", "webcams", "xxx",
    "ad", "ads", "adserver", "adservice", "adtrack", "advert", "adverts", "banners", "clickbait", "doubleclick", "popads", "popunder",
    "bet", "betting", "casino", "casinos", "gambling", "jackpot", "poker", "roulette", "slots",
    "cialis", "payday", "pharma", "pills", "replica", "spam", "viagra", "warez")
#: The same for marks that may also stand inside a longer token; these are tried on every URL.
SPAM_PATTERNS = ("*cheap-pills*/", "*spam-farm*/", "*casino*/", "*free-money*/", "*adult-video*/")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), letters, letters.lower())
    return host, F.regexp_extract(rest, r"\A[^/?#]*(/[^?#]*)", 1)


def rule_table(spark: SparkSession, rules: list[tuple[str, str]], patterns: tuple[str, ...] = SPAM_PATTERNS,
               blocked: tuple[str, ...] = BLOCKED_TOKENS) -> DataFrame:
    """Rules as rows: text, verdict, rank, regular expression and whole tokens.

    ``rules`` are (``host/path``, ``allow`` or ``block``); the longest one that fits wins.
    ``patterns``, and ``blocked`` as whole tokens of a host, block what no rule fits, and are
    not reported as rules.
    """
    rows = []
    for listed, (text, verdict) in [*((1, r) for r in rules), *((0, (p, "block")) for p in patterns)]:
        host, slash, path = text.partition("/")
        spelled = "".join(".*" if c == "*" else re.escape(c) for c in slash + path)
        sub = "" if host.startswith("*") else r"(?:[^/]*\.)?"
        regex = rf"(?s)\A{sub}" + "".join("[^/]*" if c == "*" else re.escape(c) for c in host) + spelled
        # A run at the open end of the path, or next to a star, may go on in the URL.
        whole = re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", text)
        rows.append((text if listed else None, verdict, listed, len(text), regex, whole))
    for token in blocked:
        regex = rf"(?s)\A(?:[^/]*[^A-Za-z0-9/])?{token}(?![A-Za-z0-9]).*"
        rows.append((None, "block", 0, len(token), regex, [token]))
    return spark.createDataFrame(rows, "rule string, verdict string, listed int, length int, regex string, tokens array<string>")


def index_rules(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """``rules`` with the token each is filed under; ``tokens`` has the URLs' tokens, a row each.

    A rule without a whole token is filed under the empty one, which every URL has.
    """
    held = rules.select(F.explode("tokens").alias("token")).distinct()
    counts = tokens.join(held, "token").groupBy("token").count()
    filed = (rules.select("regex", F.explode("tokens").alias("token")).join(counts, "token", "left")
             .groupBy("regex").agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))
    return rules.drop("tokens").join(filed, "regex", "left").withColumn("token", F.coalesce("token", F.lit("")))


def judge_urls(df: DataFrame, rules: DataFrame, url_col: str = "url", into: str = "judged") -> tuple[DataFrame, str]:
    """``df`` with a struct of host, path, rule and verdict per row, and the struct's name.

    A URL that nothing fits is allowed. Among rules of one length, ``block`` wins, then the
    first by text. Each row is judged on its own, so repeated rows get equal verdicts.
    """
    row, parts, tokens, name = (free_name(df, c) for c in ("row_no", "url_parts", "url_tokens", into))
    host, path = host_and_path(F.col(url_col).cast("string"))
    split = df.withColumn(parts, F.struct(host.alias("host"), path.alias("path")))
    whole = F.concat(F.col(parts).host, F.col(parts).path)
    split = split.withColumn(tokens, F.array_distinct(F.concat(F.array(F.lit("")), F.split(whole, "[^A-Za-z0-9]+"))))
    index = index_rules(rules, split.select(F.explode(tokens).alias("token")))
    filed = index.select(F.struct(*index.columns).alias(name))
    found = (split.withColumn(row, F.monotonically_increasing_id())
             .select(row, parts, *df.columns, F.explode(tokens).alias(tokens))
             .join(filed, F.col(tokens) == F.col(name).token, "left"))
    rule = F.col(name)
    fits = rule.isNotNull() & F.regexp_like(whole, rule.regex)
    ranked = F.when(fits, F.struct(rule.listed, rule.length, (rule.verdict == "block").alias("block"), rule.rule))
    best = F.max(ranked)
    grouped = found.groupBy(row).agg(best.alias(tokens), F.first(parts).alias(parts),
                                     *(F.first(c).alias(c) for c in df.columns))
    won = F.col(tokens)
    judged = F.struct(F.col(parts).host.alias("host"), F.col(parts).path.alias("path"), won["rule"].alias("rule"),
                      F.when(won.block, "block").otherwise("allow").alias("verdict"))
    return grouped.select(*df.columns, judged.alias(name)), name
