"""URL allowlist and blocklist filtering by longest matching rule."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, named_struct
from lendscope.llm.columns import lower_ascii, null_to_empty, get_columns_except
from lendscope.llm.shipping import broadcast_with_code

ALLOW, BLOCK = "allow", "block"

# Memory limit for the trie in each Python worker, and the estimated size of one node.
MAX_TRIE_BYTES = 128 * 2**20
NODE_BYTES = 250

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_ADDED_COLUMNS = ("host", "path", "rule", "verdict")

# Sentinel keys that cannot collide with a host label or path segment. They point to a host's path
# subtree and to the rules that end within the next segment, respectively.
_PATHS, _ENDINGS = 0, 1


class RuleTrie:
    """A trie of rules keyed by host labels in reverse order, then by path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]) -> None:
        self._root: dict = {}
        for host, path, verdict in rules:
            *segments, last_segment = path.split("/")
            node = self._root
            for key in (*reversed(host.split(".")), _PATHS, *segments, _ENDINGS):
                node = node.setdefault(key, {})
            rule = host + path
            node.setdefault(len(last_segment), {})[last_segment] = (
                len(rule),
                len(host),
                rule,
                verdict,
            )

    def longest_match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the longest matching rule and its verdict, or ``(None, None)`` if none matches."""
        return max(self._matches(host, path.split("/")), default=(0, 0, None, None))[2:]

    def _matches(self, host: str, segments: list[str]) -> Iterator[tuple]:
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.get(label)) is None:
                return
            path_node = host_node.get(_PATHS)
            for segment in segments:
                if path_node is None:
                    break
                for length, rules_by_prefix in path_node.get(_ENDINGS, {}).items():
                    if rule := rules_by_prefix.get(segment[:length]):
                        yield rule
                path_node = path_node.get(segment)


def url_host(url: ColumnLike) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing ASCII letters."""
    return lower_ascii(F.regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def url_path(url: ColumnLike) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def build_rule_table(
    spark: SparkSession, allowlist: Iterable[str], blocklist: Iterable[str]
) -> DataFrame:
    """Rules from entries such as ``example.com/en/``: a host, and a path from the first slash."""
    entries = [(entry.partition("/"), ALLOW) for entry in allowlist]
    entries += [(entry.partition("/"), BLOCK) for entry in blocklist]
    rows = [
        {"host": host, "path": slash + rest, "verdict": verdict}
        for (host, slash, rest), verdict in entries
    ]
    schema = pa.schema(dict.fromkeys(("host", "path", "verdict"), pa.string()))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    *,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL path. The longest rule takes precedence, with
    ties broken by host length; an entry on both lists is blocked. If no rule matches, ``rule`` is
    null and the verdict is ``default``.

    The rules are broadcast as a trie to avoid shuffling the pages. If the trie would exceed
    ``trie_bytes``, this falls back to an equivalent join on host suffixes.

    A null URL, or one without ``://``, has an empty host and path. All rows are returned, including
    duplicates. Rules without a host or verdict are ignored, and rules without a path match any path.
    """
    rules = (
        rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(lower_ascii("host").alias("host"), null_to_empty("path").alias("path"))
        .agg(F.max("verdict").alias("verdict"))
    )
    rule = F.concat("host", "path")
    num_nodes = F.regexp_count(rule, F.lit("[./]")) + 4
    estimated_bytes = (
        rules.agg(F.sum(num_nodes * NODE_BYTES + 2 * F.octet_length(rule))).first()[0]
        or 0
    )

    page = F.struct(*get_columns_except(pages, _ADDED_COLUMNS).values()).alias("page")
    parsed = pages.select(
        page, url_host("url").alias("host"), url_path("url").alias("path")
    )
    matched = (
        _match_in_trie(parsed, rules)
        if estimated_bytes <= trie_bytes
        else _match_by_join(parsed, rules)
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return matched.select("page.*", "host", "path", "best.rule", verdict)


def _match_in_trie(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    trie = broadcast_with_code(parsed.sparkSession, RuleTrie(rules.collect()))

    @F.arrow_udf("rule string, verdict string")
    def longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(trie.value.longest_match, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    return parsed.withColumn("best", longest_match("host", "path"))


def _match_by_join(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    rule = F.concat("host", "path")
    rank = F.array(F.length(rule), F.length("host"))
    ranked_rules = rules.select(
        F.col("host").alias("site"),
        F.col("path").alias("prefix"),
        named_struct(rank=rank, rule=rule, verdict="verdict").alias("entry"),
    )
    host_suffixes = F.expr(
        "transform(split(host, '[.]'), (_, n) -> substring_index(host, '.', -1 - n))"
    )
    best_matches = (
        parsed.select("host", "path")
        .distinct()
        .withColumn("site", F.explode(host_suffixes))
        .join(ranked_rules, "site")
        .filter(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max("entry").alias("best"))
    )
    return parsed.join(best_matches, ["host", "path"], "left")
