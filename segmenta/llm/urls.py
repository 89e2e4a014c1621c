"""URL filtering: rules by host and path, then a list of unwanted URLs.

Listed URLs are compared in canonical form. A blocked Bloom filter of fixed size, in which each URL
touches a single 64-bit word, passes nearly all unlisted URLs at the scan; only possible hits go on
to an exact join, which removes the false positives. A list too long for the filter costs speed,
never correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmenta.llm.bloom import bloom_filter, may_contain

#: (verdict, host, path): holds for the host and its subdomains where the path starts so.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _lower(text: Column) -> Column:
    """A-Z in lower case, nothing else changed."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def host(url: str) -> Column:
    """Host of a URL column in lower case, with port and user if given; empty without ``://`` or for null."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path(url: str) -> Column:
    """Path of a URL column without query and fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: str) -> Column:
    """One form for URLs that name the same page.

    Drops the scheme, ``www.`` and ``m.``, the fragment, tracking parameters, ``.html`` and closing slashes.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)=")))
    plain_host = F.regexp_replace(host(url), r"^(www|m)\.|:(80|443)$", "")
    plain_path = F.regexp_replace(path(url), r"(\.html?)?/*$", "")
    return F.concat_ws("?", F.concat(plain_host, plain_path), F.when(F.size(kept) > 0, F.array_join(kept, "&")))


def rule_for(host_col: str, path_col: str, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as struct(verdict, rule), or null."""
    longest_first = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [
        F.when(
            ((F.col(host_col) == name) | F.col(host_col).endswith("." + name)) & F.col(path_col).startswith(start),
            F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule")),
        )
        for verdict, name, start in longest_first
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict:string,rule:string>"))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    The longest fitting rule decides; without one, pages whose ``url`` is on the list of ``listed``
    are blocked and all others allowed. Null URLs, and those without ``://``, are never listed.
    """
    named = listed.where(host("url") != "").select(canonical("url").alias("canonical")).distinct()
    words = bloom_filter(named, "canonical")
    judged = pages.select("page_id", host("url").alias("host"), path("url").alias("path"), canonical("url").alias("canonical"))
    judged = judged.withColumn("by_rule", rule_for("host", "path", rules))
    possible = F.col("by_rule").isNull() & (F.col("host") != "") & may_contain(words, F.col("canonical"))
    # Only possible hits are looked up. All others get a key of their own that no URL equals, which spreads them over the tasks.
    nowhere = F.concat(F.lit("://"), F.xxhash64("page_id", "canonical").cast("string"))
    keyed = judged.withColumn("key", F.when(possible, F.col("canonical")).otherwise(nowhere))
    hits = named.select(F.col("canonical").alias("key"), F.lit("block").alias("by_list"))
    return keyed.join(hits, "key", "left").select(
        "page_id", "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", "by_list", F.lit("allow")).alias("verdict")
    )
