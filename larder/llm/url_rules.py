"""URL allowlists and blocklists, stored as a broadcast trie keyed by reversed host labels and then path segments.

A rule such as ``example.net/en/`` matches that host and all its subdomains if the URL's path starts with ``/en/``.
The longest matching rule takes precedence. Ties are broken by the longer host, then by block over allow.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_extract, regexp_replace, translate

from larder.llm.batches import Columns, sanitize_text, with_computed_columns

ALLOW, BLOCK = "allow", "block"
MAX_RULE_CHARS = 2048
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


class _RuleEntry(NamedTuple):
    """A rule whose tuple ordering defines its precedence."""

    length: int
    host_length: int
    verdict: str
    rule: str | None


@dataclass(slots=True)
class _Node:
    """A trie node. ``endings`` holds the rules that terminate here, keyed by the text after their last slash."""

    children: dict[str, "_Node"] = field(default_factory=dict)
    endings: dict[str, _RuleEntry] = field(default_factory=dict)
    longest_ending: int = 0


class RuleTrie:
    """Indexes rules by reversed host labels, then path segments. A trailing slash distinguishes segment keys."""

    def __init__(self, rules: Iterable[tuple[str | None, str | None]]):
        self._root = _Node()
        for verdict, rule in rules:
            if verdict is not None and rule is not None:
                self._add(verdict, rule)

    def _add(self, verdict: str, rule: str) -> None:
        host, slash, path = rule.partition("/")
        if verdict not in (ALLOW, BLOCK) or not host or len(rule) > MAX_RULE_CHARS:
            raise ValueError(f"not a URL rule: {verdict} {rule[:100]}")
        host = host.translate(_ASCII_LOWER)
        *segments, last_segment = (slash + path).split("/")
        node = self._root
        for key in [
            *reversed(host.split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = node.children.setdefault(key, _Node())
        entry = _RuleEntry(len(rule), len(host), verdict, host + slash + path)
        node.endings[last_segment] = max(entry, node.endings.get(last_segment, entry))
        node.longest_ending = max(node.longest_ending, len(last_segment))

    def fitting(self, host: str, path: str) -> Iterator[_RuleEntry]:
        """Yield every matching rule. Lookup time depends on the URL, not on the number of rules."""
        host_node, segments = self._root, path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            node = host_node
            for segment in segments:
                for length in range(min(len(segment), node.longest_ending) + 1):
                    if entry := node.endings.get(segment[:length]):
                        yield entry
                if (node := node.children.get(f"{segment}/")) is None:
                    break


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame | Iterable[tuple[str, str]],
    url_col: str = "url",
    default: str = ALLOW,
    bare_host: bool = True,
    max_rules: int = 200_000,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` (or null) and ``verdict`` (or ``default``).

    ``rules`` contains (verdict, rule) pairs. Pairs containing a null are ignored. Exceeding ``max_rules`` raises an
    error, to bound the broadcast size. The host is extracted after the first ``://``, with A-Z lowercased.
    ``bare_host`` strips the userinfo, port and trailing dot, which could otherwise be used to bypass a rule.

    A URL that is null, empty or missing ``://`` gets an empty host and path and matches no rule. Rows are evaluated
    independently, with no length limit. Existing columns are preserved unless an output column has the same name.
    Empty input produces empty output.
    """
    if isinstance(rules, DataFrame):
        rules = rules.limit(max_rules + 1).collect()
    rules = list(islice(rules, max_rules + 1))
    if len(rules) > max_rules:
        raise ValueError(
            f"more than {max_rules} URL rules; raise max_rules if the executors have the memory"
        )
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))
    default_entry = _RuleEntry(0, 0, default, None)

    def match_rules(paths: pa.Array, hosts: pa.Array) -> Columns:
        matches = map(
            broadcast_trie.value.fitting, hosts.to_pylist(), paths.to_pylist()
        )
        best_matches = [max(entries, default=default_entry) for entries in matches]
        return [
            hosts,
            paths,
            [entry.rule for entry in best_matches],
            [entry.verdict for entry in best_matches],
        ]

    host, path = (
        regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    if bare_host:
        host = regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "")
    return with_computed_columns(
        pages,
        "host string, path string, rule string, verdict string",
        match_rules,
        path,
        host,
    )
