"""Allow and block rules for URLs.

A rule is a host and a path. It fits its host and every subdomain of it, if the
URL's path starts with the rule's. Each URL is expanded into host suffixes and
path prefixes of the shapes that rules have, these are joined with the rules on
a short prefix of their digest, and the full digest confirms the match. The
longest rule wins; between equally long ones the longer host, then ``block``.

URLs without ``://`` and NULL have an empty host and path, which no rule fits.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
PREFIX_DIGITS = 8  # hex digits of the digest that the join compares


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def _labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Per page: id, ``host``, ``path``, the winning ``rule`` (NULL if none fits) and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``action`` (allow or block).
    URLs that no rule fits get ``default``. Repeated pages are judged alike.
    """
    rules = rules.select(F.translate("host", CAPITALS, CAPITALS.lower()).alias("host"), "path", "action").where(
        "host != '' AND path IS NOT NULL AND action IS NOT NULL")
    # Few at any number of rules: hosts have at most 127 labels and paths some thousand characters.
    shapes = rules.select(_labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).distinct().collect()
    listed = (rules.withColumn("digest", F.sha2(F.concat("host", "path"), 256))
              .groupBy("digest", "host", "path").agg(F.max("action").alias("action"))  # block before allow
              .groupBy(F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"))
              .agg(F.collect_list(F.struct("digest", "host", "path", "action")).alias("rules")))

    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    shape = F.from_json(F.lit(json.dumps([s.asDict() for s in shapes])), "array<struct<labels int, chars int>>")  # one value, so the plan stays small
    fits = F.filter(shape, lambda s: (s["labels"] <= F.col("labels")) & (s["chars"] <= F.col("chars")))
    expressions = F.transform(fits, lambda s: F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -s["labels"]),
                                                       F.substr(F.col("path"), F.lit(1), s["chars"])))
    asked = (judged.select("host", "path", _labels(F.col("host")).alias("labels"), F.length("path").alias("chars")).distinct()
             .select("host", "path", F.explode(expressions).alias("expression"))
             .withColumn("digest", F.sha2("expression", 256))
             .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)))
    fitting = (asked.join(listed, "prefix")
               .select(asked.host, asked.path, F.explode(F.filter("rules", lambda r: r.digest == F.col("digest"))).alias("r"))
               .groupBy("host", "path")
               .agg(F.max(F.struct((F.length("r.host") + F.length("r.path")).alias("n"), F.length("r.host").alias("h"),
                                   F.col("r.action").alias("action"), F.concat("r.host", "r.path").alias("rule"))).alias("best")))
    return judged.join(fitting, ["host", "path"], "left").select(
        F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"))
