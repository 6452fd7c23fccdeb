"""URL filtering by host and path allow/block rules, using a broadcast trie or, for large rule sets, a join."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.llm.documents import (
    ascii_lower,
    iter_values,
    named_struct,
    unique_column_name,
    with_struct_fields,
)
from salelens.llm.salting import salted_join
from salelens.operators.frames import collect_aggregates
from salelens.shipping import ship_library
from salelens.sources.scratch import stage_to_parquet

VERDICTS = ("allow", "block")
# About 100 MB in each Python worker.
MAX_TRIE_NODES = 250_000

_INVALID_RULE_MESSAGE = (
    f"A rule needs a verdict in {VERDICTS}, a host, and no path or one from the root"
)
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MATCH_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True, slots=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in VERDICTS
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"{_INVALID_RULE_MESSAGE}: {self}")

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def precedence(self) -> tuple:
        """Sort key that prefers the longest rule, then the longest host, then block over allow."""
        return len(self.name), len(self.host), self.verdict == "block"


@dataclass(slots=True)
class _Node:
    """A trie node. Child keys are host labels or slash-terminated path segments; rules are (path remainder, rule)."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    rules: tuple[tuple[str, Rule], ...] = ()


class RuleTrie:
    """A trie of rules indexed by host labels from right to left, then by path segments."""

    def __init__(self, rules: Iterable[Rule]):
        self._root = _Node()
        self.n_nodes = 1
        for rule in rules:
            *segments, remainder = rule.path.split("/")
            node = self._root
            for key in [
                *reversed(rule.host.translate(_ASCII_LOWER).split(".")),
                *(f"{s}/" for s in segments),
            ]:
                self.n_nodes += key not in node.children
                node = node.children.setdefault(key, _Node())
            node.rules += ((remainder, rule),)

    def longest_match(self, host: str, path: str) -> Rule | None:
        """Return the highest-precedence rule matching a lowercase host and a path, or None."""
        return max(
            self._fitting(host, path.split("/")),
            key=lambda rule: rule.precedence,
            default=None,
        )

    def _fitting(self, host: str, segments: list[str]) -> Iterator[Rule]:
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            path_node = host_node
            for segment in segments:
                yield from (
                    rule
                    for remainder, rule in path_node.rules
                    if segment.startswith(remainder)
                )
                if (path_node := path_node.children.get(f"{segment}/")) is None:
                    break


def classify_urls(
    pages: DataFrame,
    rules: Iterable[Rule] | DataFrame,
    default: str = "allow",
    max_nodes: int = MAX_TRIE_NODES,
) -> DataFrame:
    """Classify each row's `url` by the longest matching rule.

    Adds `host` (after the first `://` up to `/`, `?` or `#`, ASCII-lowercased and including any port),
    `path` (from there up to `?` or `#`), `rule` (the matching rule's host and path, or null) and `verdict` (the rule's
    verdict, or `default`). Ties are broken by `Rule.precedence`.

    An iterable of rules is broadcast as a trie of at most `max_nodes` nodes, avoiding a shuffle. Pass larger rule sets
    as a DataFrame with the fields of `Rule` (a null path means no path). It is always joined, with identical results.

    A URL that is null or lacks `://` gets an empty host and path and matches no rule. URLs are never truncated.
    Rows are classified independently, including duplicates, and only `url` is read. Empty input returns no rows.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = with_struct_fields(
        pages, named_struct({"host": ascii_lower(host), "path": path})
    )
    if isinstance(rules, DataFrame):
        return _classify_with_join(parsed, rules, default)
    return _classify_with_trie(parsed, RuleTrie(rules), default, max_nodes)


def _classify_with_trie(
    pages: DataFrame, trie: RuleTrie, default: str, max_nodes: int
) -> DataFrame:
    if trie.n_nodes > max_nodes:
        raise ValueError(
            f"The rules need {trie.n_nodes} trie nodes, but {max_nodes} may be broadcast; give a table"
        )
    ship_library(pages.sparkSession)
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(trie)

    @F.arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(
            broadcast_trie.value.longest_match, iter_values(hosts), iter_values(paths)
        )
        return pa.array(
            [
                (rule.name, rule.verdict) if rule else (None, default)
                for rule in matches
            ],
            _MATCH_TYPE,
        )

    return with_struct_fields(pages, match_rules("host", "path"))


def _classify_with_join(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    """Join distinct URLs to rules on host suffix, then on the path truncated to that suffix's rule prefix lengths."""
    rules = stage_to_parquet(_select_top_precedence_rules(rules))
    (max_depth,) = collect_aggregates(
        rules, "coalesce(max(size(split(suffix, '[.]'))), 1)"
    )
    suffixes = f"array_distinct(transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n)))"
    urls = stage_to_parquet(pages.select("host", "path").distinct()).selectExpr(
        "*", f"explode({suffixes}) AS suffix"
    )
    prefix_lengths = rules.groupBy("suffix").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    candidates = _join_skewed_keys(urls, prefix_lengths, ["suffix"]).selectExpr(
        "host",
        "path",
        "suffix",
        "explode(array_distinct(transform(lengths, n -> left(path, n)))) AS prefix",
    )
    matches = _join_skewed_keys(
        stage_to_parquet(candidates), rules, ["suffix", "prefix"]
    )
    best_matches = stage_to_parquet(
        matches.groupBy("host", "path").agg(F.max("ranked").alias("ranked"))
    )

    match_alias = unique_column_name(pages, "match")
    match = F.col(match_alias)
    join_condition = (F.col("host") == match["host"]) & (F.col("path") == match["path"])
    # AQE can split the skewed partition of a frequent URL because both join sides come directly from a shuffle.
    joined = pages.join(
        best_matches.select(F.struct("*").alias(match_alias)).hint("merge"),
        join_condition,
        "left",
    )
    results = {
        "rule": match["ranked"]["rule"],
        "verdict": F.coalesce(match["ranked"]["verdict"], F.lit(default)),
    }
    return with_struct_fields(joined, named_struct(results)).drop(match_alias)


def _select_top_precedence_rules(rules: DataFrame) -> DataFrame:
    """Return the top rule per host `suffix` and path `prefix`, as a struct that sorts by `Rule.precedence`."""
    rules = rules.select("verdict", "host", "path").fillna("")
    is_valid = (
        F.col("verdict").isin(*VERDICTS)
        & (F.col("host") != "")
        & F.substring("path", 1, 1).isin("", "/")
    )
    if invalid_rule := rules.filter(~is_valid).first():
        raise ValueError(f"{_INVALID_RULE_MESSAGE}: {invalid_rule}")
    rule_name = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule_name), F.length("host"), "verdict", rule_name.alias("rule")
    )
    grouped = rules.groupBy(
        ascii_lower(F.col("host")).alias("suffix"), F.col("path").alias("prefix")
    )
    return grouped.agg(F.max(precedence).alias("ranked"))


def _join_skewed_keys(df: DataFrame, lookup: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join `df` to `lookup`, salting skewed keys such as the suffix `com`."""
    lookup_with_counts = (
        df.groupBy(*keys).agg(F.count("*").alias("n_rows")).join(lookup, keys)
    )
    return salted_join(df, stage_to_parquet(lookup_with_counts), keys)
