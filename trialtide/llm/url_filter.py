"""Apply URL allow and block rules using Bloom filter cascades, without joining or shuffling the pages."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialtide.llm.bloom_cascade import MAX_BYTES, BloomCascade
from trialtide.llm.expressions import bind_once, constant_array

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Match each page's `url` against `rules` and add `host`, `path`, `rule` and `verdict` columns.

    `rules` has `host`, `path` (empty or starting with a slash) and `verdict` (allow or block). A rule matches its
    host and all subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host; a rule listed with both verdicts blocks. A null rule path is treated as empty,
    and rules without a host are ignored. If no rule matches, `rule` is null and the verdict is `default`. This
    includes URLs that are null or lack `://`, which get an empty host and path. Duplicate rows are preserved, and
    existing columns with the output names are overwritten.

    The cascades are exact for the URLs in `pages` at call time. `max_bytes` limits the size of each cascade.
    """
    rule_key = F.concat(_lower_ascii(F.col("host")), F.coalesce("path", F.lit("")))
    rules = rules.filter(F.col("host") != "").select(
        "host", "verdict", rule_key.alias("key")
    )

    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed_pages = pages.withColumns({"host": _lower_ascii(host), "path": path})
    candidates = _candidate_rule_keys(F.col("host"), F.col("path"), rules)

    candidate_keys = parsed_pages.select(F.inline(candidates)).select("key")
    rule_filter = BloomCascade.build(rules, candidate_keys, max_bytes)
    block_filter = BloomCascade.build(
        rules.filter(F.col("verdict") == BLOCK), rules, max_bytes
    )

    matching_rules = F.filter(
        candidates, lambda candidate: rule_filter.contains(candidate["key"])
    )
    verdict = (
        F.when(F.isnull("rule"), default)
        .when(block_filter.contains(F.col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    return parsed_pages.withColumn(
        "rule", F.array_max(matching_rules)["key"]
    ).withColumn("verdict", verdict)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _candidate_rule_keys(host: Column, path: Column, rules: DataFrame) -> Column:
    """Combine each domain suffix of `host` with each prefix of `path`, as structs that sort by precedence.

    Only domain depths and path lengths present in `rules` are used, which bounds the key count for very long URLs.
    """
    depths, path_lengths = rules.agg(
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.length("key") - F.length("host")),
    ).first()
    domains = F.transform(
        constant_array(depths, "int"), lambda depth: _domain_suffix(host, depth)
    )
    path_prefixes = F.transform(
        constant_array(path_lengths, "int"), lambda length: F.substring(path, 1, length)
    )

    def build_candidate(domain: Column, path_prefix: Column) -> Column:
        key = F.concat(domain, path_prefix)
        return F.struct(
            F.length(key).alias("length"),
            F.length(domain).alias("host_length"),
            key.alias("key"),
        )

    def combine_with_domains(prefixes: Column) -> Column:
        return F.transform(
            F.array_distinct(domains),
            lambda d: F.transform(prefixes, lambda p: build_candidate(d, p)),
        )

    return F.flatten(bind_once(F.array_distinct(path_prefixes), combine_with_domains))


def _domain_suffix(host: Column, n_labels: Column) -> Column:
    return F.call_function("substring_index", host, F.lit("."), -n_labels)
