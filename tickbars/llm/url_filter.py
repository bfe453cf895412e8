"""URL allowlist and blocklist filtering, matched on hashed host suffixes and path prefixes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.sources.scratch import materialize_with_aggregate

RULE_SCHEMA = "host string, path string, verdict string"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 96


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    broadcast_bytes: int = 32 << 20,
    n_salts: int = 16,
) -> DataFrame:
    """Classify each ``page_id, url`` row using the ``host, path, verdict`` rules.

    Returns ``page_id, host, path, rule, verdict, url``, one row per input row. The host runs from
    the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues to ``?``
    or ``#``. A rule matches its host and all subdomains if its path is a prefix of the URL's path.
    The longest rule takes precedence, then the longer host, then ``block`` over ``allow``. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    Each URL is exploded into host suffixes and path prefixes, at the depths and lengths present
    in the rules. These are joined to the rules on a four-byte SHA-256 prefix, and matches are
    verified against the full digest. Rule sets of up to ``broadcast_bytes`` are broadcast. Larger
    ones use a shuffle join, with each join key salted into ``n_salts`` buckets.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Null and
    duplicate ids get no special handling. Rules without a host or verdict are ignored, and a null
    rule path matches every path. Other input columns are dropped.
    """
    hashed_rules, rule_stats = materialize_with_aggregate(
        _hash_rules(rules), _rule_stats()
    )
    parsed_pages = pages.select("page_id", F.col("url").cast("string")).withColumns(
        {"host": _lower_ascii(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    lookup_keys = _explode_lookup_keys(
        parsed_pages, rule_stats.depths, rule_stats.lengths
    )
    if (rule_stats.size or 0) <= broadcast_bytes:
        candidates = lookup_keys.join(F.broadcast(hashed_rules), "short_hash")
    else:
        salted_keys = lookup_keys.withColumn(
            "salt", F.pmod(F.hash("page_id", "url"), F.lit(n_salts))
        )
        salted_rules = hashed_rules.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        candidates = salted_keys.join(salted_rules, ["short_hash", "salt"])

    # Use startswith because an equality would make the digest a second, much wider join key.
    matches = candidates.filter(F.startswith("digest", "rule_digest"))
    precedence = F.struct(
        F.length("rule"), "depth", F.col("verdict") == "block", "verdict", "rule"
    )
    page_key = F.struct("page_id", "url").alias("page")
    best_matches = matches.groupBy(page_key).agg(F.max(precedence).alias("winner"))
    verdict = F.coalesce("winner.verdict", F.lit(default)).alias("verdict")
    classified = parsed_pages.select("*", page_key).join(best_matches, "page", "left")
    return classified.select("page_id", "host", "path", "winner.rule", verdict, "url")


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    return valid_rules.select(
        F.concat(host, path).alias("rule"),
        "verdict",
        _host_depth(host).alias("depth"),
        F.length(path).alias("path_length"),
        _digest(host, path).alias("rule_digest"),
    ).withColumn("short_hash", _short_hash("rule_digest"))


def _rule_stats() -> Column:
    """Aggregate the rules' estimated size in bytes and distinct host depths and path lengths."""
    return F.struct(
        F.sum(F.octet_length("rule") + _BYTES_PER_RULE).alias("size"),
        F.collect_set("depth").alias("depths"),
        F.collect_set("path_length").alias("lengths"),
    )


def _explode_lookup_keys(
    parsed_pages: DataFrame, depths: list[int], lengths: list[int]
) -> DataFrame:
    """Return ``page_id, url, digest, short_hash`` per candidate host suffix and path prefix."""

    def explode_up_to(values: list[int], limit: Column) -> Column:
        sorted_values = F.lit(sorted(values)).cast("array<int>")
        return F.explode(F.filter(sorted_values, lambda value: value <= limit))

    exploded = parsed_pages.withColumn(
        "labels", explode_up_to(depths, _host_depth(F.col("host")))
    )
    exploded = exploded.withColumn("length", explode_up_to(lengths, F.length("path")))
    digest = _digest(
        F.expr("substring_index(host, '.', -labels)"), F.left("path", "length")
    )
    hashed = exploded.select("page_id", "url", digest.alias("digest"))
    return hashed.withColumn("short_hash", _short_hash("digest"))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER, _UPPER.lower())


def _host_depth(host: Column) -> Column:
    return F.size(F.split(host, r"\."))


def _digest(host: Column, path: Column) -> Column:
    """Return the SHA-256 of ``host#path``. A URL's host and path never contain the separator."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _short_hash(digest_col: str) -> Column:
    return F.conv(F.hex(F.substring(digest_col, 1, 4)), 16, 10).cast("long")
