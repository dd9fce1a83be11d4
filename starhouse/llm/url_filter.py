"""URL filtering with a blocked Bloom filter followed by an exact join, using only built-in functions.

Each blocklist entry is keyed by its canonical URL, and each rule by its host and path. A page is looked up by its
canonical URL and by every host suffix and path prefix whose depth and length occur in the rules. A size-bounded
Bloom filter discards nearly all of these keys before any shuffle, and the exact join removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_sort,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    isnull,
    left,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starhouse.llm.bloom import BlockedBloomFilter
from starhouse.llm.tables import stage
from starhouse.llm.words import ascii_lower

RULES_SCHEMA = "verdict string, host string, path string"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_TRACKING_PARAM_PATTERN = r"^(?:utm_[a-z]+|fbclid|gclid|ref)(?:=|\z)"

# Salting spreads a hot join key, such as a rule for a whole top-level domain, across this many buckets.
_NUM_SALT_BUCKETS = 1024


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and a slash, ``?`` or ``#``; empty if absent."""
    return ascii_lower(_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return _part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, tracking parameters and fragment, and sorts
    the remaining query parameters.
    """
    host = regexp_replace(
        extract_host(url), r"^(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z", ""
    )
    parameters = F.filter(
        split(_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(array_sort(parameters), "&"), lit(""))
    return when(
        host != "",
        concat_ws(
            "?", concat(lit("//"), host, rtrim(extract_path(url), lit("/"))), query
        ),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_urls: DataFrame | None = None,
    max_blocks: int = 1 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict, listed) for every row of ``pages``.

    Each of the ``rules`` (verdict, host, path) matches its host and all subdomains by path prefix. The longest match
    wins; ties go to "block", then to the longer host. If no rule matches, a page is blocked if it is ``listed``,
    meaning its canonical URL equals that of a ``url`` in ``blocked_urls``. Otherwise it is allowed.

    A null or malformed URL has an empty host and path, and is allowed. Duplicate rows and null ids are evaluated
    normally, and other columns are ignored. A null rule path is treated as empty. Rules without a host or verdict
    and blocklist URLs without a host never match.
    """
    rule_lookup = stage(_build_rule_lookup(rules, blocked_urls))
    bloom = BlockedBloomFilter(rule_lookup, max_blocks=max_blocks)
    host_depths, path_lengths = rule_lookup.agg(
        collect_set("depth"), collect_set("path_length")
    ).first()

    url = coalesce(col(url_col).cast("string"), lit(""))
    salt = pmod(xxhash64(id_col, url), lit(_NUM_SALT_BUCKETS)).cast("int")
    parsed = pages.select(
        col(id_col).alias("page_id"), url.alias("url"), salt.alias("salt")
    )
    parsed = parsed.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    lookup_keys = parsed.select(
        "url", "salt", explode(_keys(host_depths, path_lengths)).alias("key")
    )
    bloom_hits = stage(bloom.possible_hits(lookup_keys))

    matched_keys = (
        bloom_hits.select("key", "salt")
        .distinct()
        .hint("shuffle_hash")
        .join(rule_lookup, "key")
    )
    matches = bloom_hits.join(stage(matched_keys), ["key", "salt"]).groupBy(
        "url", "salt"
    )
    matches = stage(
        matches.agg(
            F.max("ruling").alias("ruling"), bool_or(isnull("ruling")).alias("listed")
        )
    )
    is_blocklisted = coalesce("listed", lit(False))
    verdict = coalesce(
        "ruling.verdict", when(is_blocklisted, "block").otherwise("allow")
    )
    return parsed.join(matches, ["url", "salt"], "left").select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        is_blocklisted.alias("listed"),
    )


def _part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_idx)


def _rule_key(host: Column, path: Column) -> Column:
    """Join host and path with ``#``, which cannot occur in either of them or in a canonical URL."""
    return concat(host, lit("#"), path)


def _build_rule_lookup(rules: DataFrame, blocked_urls: DataFrame | None) -> DataFrame:
    """Return one row per key. Rule keys carry their highest-priority ``ruling``, host depth and path length."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    priority = struct(
        F.length(rule).alias("size"),
        "verdict",
        F.length(host).alias("reach"),
        rule.alias("rule"),
    )
    size_cols = [
        size(split(host, r"\.")).alias("depth"),
        F.length(path).alias("path_length"),
    ]
    entries = rules.filter((host != "") & col("verdict").isNotNull())
    entries = entries.groupBy(_rule_key(host, path).alias("key"), *size_cols).agg(
        F.max(priority).alias("ruling")
    )
    if blocked_urls is None:
        return entries
    blocklist_keys = (
        blocked_urls.select(canonicalize_url(col("url")).alias("key"))
        .distinct()
        .dropna()
    )
    return entries.unionByName(blocklist_keys, allowMissingColumns=True)


def _keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Return a page's candidate rule keys for the given host depths and path lengths, plus its canonical URL."""
    host, path = col("host"), col("path")

    def build_substrings(sizes: list[int], substring_fn) -> Column:
        return array_distinct(
            transform(lit(sorted(sizes)).cast("array<int>"), substring_fn)
        )

    suffixes = build_substrings(
        host_depths,
        lambda depth: call_function("substring_index", host, lit("."), -depth),
    )
    prefixes = build_substrings(path_lengths, lambda length: left(path, length))
    rule_keys = transform(
        suffixes,
        lambda suffix: transform(prefixes, lambda prefix: _rule_key(suffix, prefix)),
    )
    return array_append(flatten(rule_keys), canonicalize_url(col("url")))
