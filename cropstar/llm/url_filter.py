"""Filter URLs with allow and block rules on host and path, using longest-prefix matching in a broadcast trie."""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    xxhash64,
)

from cropstar.llm.batches import broadcast, make_text_udf
from cropstar.operators.skew import salted_join
from cropstar.storage import materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Field order sets precedence when taking the max: longer rule, then longer host, then "block" over "allow".
_MATCH_SCHEMA = "length int, host_length int, verdict string, rule string"
Match = tuple[int, int, str, str]


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def host_and_path(url: Column, bare_host: bool = False) -> tuple[Column, Column]:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) and the path (up to ``?`` or ``#``).

    The host is ASCII-lowercased, and ``bare_host`` also strips its user info, port and trailing dot. Both parts are
    empty if the URL is null or has no ``://``.
    """
    host, path = (
        coalesce(regexp_extract(url, _HOST_AND_PATH, group), lit(""))
        for group in (1, 2)
    )
    return (
        _ascii_lower(
            regexp_replace(host, r"^.*@|\.?(:\d*)?\z", "") if bare_host else host
        ),
        path,
    )


def site_of(url: Column) -> tuple[Column, Column]:
    """Return a URL's bare host and top-level directory, which is empty if the path has none."""
    host, path = host_and_path(url, bare_host=True)
    return host, regexp_extract(path, "^/([^/]*)/", 1)


class RuleTrie:
    """A trie of URL rules, keyed by host labels in reverse order and then by path segments.

    Nodes are integer IDs. The part of a rule's path after the last slash is matched as a prefix of the URL's next
    segment, so each node stores these prefixes grouped by length.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._children: dict[tuple[int, str], int] = {}
        self._endings: dict[int, dict[int, dict[str, Match]]] = {}
        for host, path, verdict in rules:
            *directories, prefix = path.split("/")
            node = 0
            for edge in [
                *reversed(host.split(".")),
                *(f"{directory}/" for directory in directories),
            ]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            matches_by_prefix = self._endings.setdefault(node, {}).setdefault(
                len(prefix), {}
            )
            match = (len(host + path), len(host), verdict, host + path)
            matches_by_prefix[prefix] = max(match, matches_by_prefix.get(prefix, match))

    def _along_path(self, node: int, segments: list[str]) -> Iterator[Match]:
        for segment in segments:
            for length, matches_by_prefix in self._endings.get(node, {}).items():
                if segment[:length] in matches_by_prefix:
                    yield matches_by_prefix[segment[:length]]
            if (node := self._children.get((node, f"{segment}/"))) is None:
                return

    def longest_match(self, address: str) -> Match | None:
        """Return the highest-precedence match for a concatenated host and path, or None if no rule matches."""
        host, *segments = address.split("/")
        matches, node = [], 0
        for label in reversed(host.split(".")):
            if (node := self._children.get((node, label))) is None:
                break
            matches += self._along_path(node, ["", *segments])
        return max(matches, default=None)


def _longest_match(address: Column, rules: DataFrame) -> Column:
    trie = broadcast(rules.sparkSession, RuleTrie(rules.collect()))
    return make_text_udf(
        lambda addresses: list(map(trie.value.longest_match, addresses)), _MATCH_SCHEMA
    )(address)


def _match_sharded_rules(
    pages: DataFrame, address: Column, rule_shards: Iterable[DataFrame]
) -> DataFrame:
    """Add the longest match across all shards as ``rule``. Only the distinct addresses are rescanned per shard."""
    pages_with_id = pages.select(
        struct("*"), address, monotonically_increasing_id()
    ).toDF("page", "address", "row")
    materialized_pages = materialize(pages_with_id, "pages")
    addresses = materialize(
        materialized_pages.select("address").distinct(), "addresses"
    )

    def match_shard(rules: DataFrame) -> DataFrame:
        match = explode(array_compact(array(_longest_match(col("address"), rules))))
        return materialize(addresses.select("address", match.alias("rule")), "matches")

    best_matches = (
        reduce(DataFrame.union, map(match_shard, rule_shards))
        .groupBy("address")
        .agg(F.max("rule").alias("rule"))
    )
    pages_with_rule = salted_join(
        materialized_pages, best_matches, ["address"], ["row"], "left"
    )
    return pages_with_rule.select(
        col("page").withField("rule", col("rule")).alias("page")
    ).select("page.*")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    bare_host: bool = False,
    trie_bytes: int = 4 << 20,
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url`` (see ``host_and_path``), the best matching ``rule`` and its ``verdict``.

    ``rules`` has columns (host, path, verdict), where verdict is "allow" or "block". A rule matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest combined host and path takes precedence;
    ties go to the longer host, then to "block". Unmatched URLs get a null ``rule`` and the ``default`` verdict. Each
    trie holds about ``trie_bytes`` of rules. Larger rule sets are sharded, which costs one shuffle of the pages.

    A null URL is treated as empty. A rule with a null path matches every path, a rule without a host is ignored, and
    an invalid verdict raises ``ValueError``. All rows and columns are preserved, except that the four output columns
    overwrite any existing ones of the same name. Empty input returns no rows.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rules = rules.filter("host != ''").distinct()
    is_valid = coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
    total_bytes, n_invalid = rules.agg(
        F.sum(octet_length(concat("host", "path"))), count_if(~is_valid)
    ).first()
    if n_invalid or default not in (ALLOW, BLOCK):
        raise ValueError(f'A verdict must be "{ALLOW}" or "{BLOCK}".')
    n_shards = max(1, math.ceil((total_bytes or 0) / trie_bytes))

    host, path = host_and_path(col("url"), bare_host)
    pages = pages.withColumns({"host": host, "path": path})
    address = concat("host", "path")
    if n_shards == 1:
        pages_with_rule = pages.withColumn("rule", _longest_match(address, rules))
    else:
        shard_id = pmod(xxhash64("host", "path"), lit(n_shards))
        rules = materialize(rules, "rules")
        pages_with_rule = _match_sharded_rules(
            pages, address, (rules.filter(shard_id == i) for i in range(n_shards))
        )
    return pages_with_rule.withColumns(
        {"rule": col("rule.rule"), "verdict": coalesce("rule.verdict", lit(default))}
    )
