"""Allow or block pages by URL, using only built-in Spark functions.

A few hand-written host and path rules take precedence. Remaining pages are checked against a URL
blocklist, which may be far too large to broadcast. A blocked Bloom filter (Putze, Sanders and
Singler, 2007) rules out nearly all unlisted pages without a shuffle. Only its candidate matches
go through an exact hash join, which removes the false positives.
"""

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.frames import (
    column,
    columns_by_name,
    unnest_input_columns,
    nest_input_columns,
)
from termloom.plans.joins import Measured, broadcast_limit, join, measure
from termloom.plans.scratch import stage

ALLOW, BLOCK = "allow", "block"

# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid|ref)(=|\z)"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# A block is one cache line of eight 64-bit lanes, and a key sets one bit in each lane.
_BLOOM_LANES = 8
_BLOCK_ROW_BYTES = 104


class UrlRule(NamedTuple):
    """Rule matching a lowercase host and its subdomains when the URL path starts with ``path``."""

    host: str
    path: str
    verdict: str


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter stored as a DataFrame of non-empty blocks (``block``, ``lanes``)."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys: Measured, bits_per_key: float) -> "BloomFilter":
        """Build a filter from a single-column DataFrame of keys.

        The size is capped at the broadcast limit. Beyond that, each key gets fewer bits and the
        false positive rate rises.
        """
        target_blocks = math.ceil(keys.n_rows * bits_per_key / (64 * _BLOOM_LANES))
        max_blocks = broadcast_limit(keys.rows.sparkSession) // _BLOCK_ROW_BYTES
        n_blocks = max(min(target_blocks, max_blocks), 1)
        probes = keys.rows.select(*_bloom_probe(keys.rows[0], n_blocks)).groupBy(
            "block"
        )
        lanes = F.array(
            *(F.bit_or(_bloom_bit_mask(lane)) for lane in range(_BLOOM_LANES))
        )
        return cls(stage(probes.agg(lanes.alias("lanes"))), n_blocks)

    def test(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``possible``, which is false only if ``key`` is definitely not in the filter."""
        probes = df.select("*", *_bloom_probe(F.col(key), self.n_blocks))
        is_set = (
            F.col("lanes")[lane].bitwiseAND(_bloom_bit_mask(lane)) != 0
            for lane in range(_BLOOM_LANES)
        )
        might_contain = reduce(
            operator.and_, is_set, F.isnotnull("lanes") & F.isnotnull(key)
        )
        joined = probes.join(F.broadcast(self.blocks), "block", "left")
        return joined.select(*df.columns, might_contain.alias("possible"))


def apply_url_rules(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    bits_per_key: float = 16,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest matching rule wins; ties go to the longer host, then to ``block``. If no rule
    matches, a page is blocked when its canonical URL equals that of a ``url`` in ``blocklist``.
    A null URL, or one without ``://``, has an empty host and path, never matches the blocklist
    and is allowed. Duplicate pages are preserved, and duplicate blocklist entries have no effect.
    """
    canonical_urls = blocklist.select(
        canonicalize_url(F.col("url").cast("string")).alias("canonical")
    )
    keys = measure(canonical_urls.distinct())
    url = column(url_column).cast("string")
    url_parts = url_host(url).alias("host"), url_path(url).alias("path")
    df = nest_input_columns(pages, *url_parts, url.alias("url")).withColumn(
        "fit", _best_matching_rule(rules)
    )
    df = df.withColumn(
        "canonical", F.when(F.isnull("fit"), canonicalize_url(F.col("url")))
    )
    probed = BloomFilter.of(keys, bits_per_key).test(df, "canonical")

    entries = keys.select("canonical", F.lit(BLOCK).alias("entry"))
    candidates = join(
        probed.where("possible"), entries, "canonical", "left", hashed=True
    )
    combined = candidates.unionByName(
        probed.where(~F.col("possible")), allowMissingColumns=True
    )
    verdict = F.coalesce("fit.verdict", "entry", F.lit(ALLOW))
    return unnest_input_columns(
        combined,
        columns_by_name("host", "path")
        | {"rule": F.col("fit.rule"), "verdict": verdict},
    )


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no ``://``.

    Drops the scheme, user info, ``www.``, default port, fragment, tracking parameters and repeated
    or trailing slashes, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.split(_extract_url_part(url, 3), "&")
    pairs = F.filter(
        parameters, lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.nullif(F.array_join(F.sort_array(pairs), "&"), F.lit(""))
    return F.when(url.contains("://"), F.concat_ws("?", F.concat(host, path), query))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")

    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        result = F.struct(name.alias("rule"), verdict.alias("verdict"))
        return F.when(host_matches & F.col("path").startswith(rule.path), result)

    def priority_key(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=priority_key, reverse=True)), no_match
    )


def _bloom_probe(key: Column, n_blocks: int) -> tuple[Column, Column]:
    digest = F.xxhash64(key)
    return F.pmod(digest, F.lit(n_blocks)).alias("block"), F.xxhash64(digest).alias(
        "pattern"
    )


def _bloom_bit_mask(lane: int) -> Column:
    position = F.shiftrightunsigned("pattern", 6 * lane).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
