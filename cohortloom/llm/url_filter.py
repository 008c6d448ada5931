"""URL allowlist and blocklist filtering using a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortloom.llm.frames import expand_struct
from cohortloom.llm.tasks import broadcast_model

ALLOW, BLOCK = "allow", "block"
MAX_RULES = 5_000_000

_HOST_AND_PATH_PATTERN = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_RESULT_COLUMNS = ["host", "path", "rule", "verdict"]
# Labels and segments never contain a slash, so these sentinel keys cannot collide with them.
_PATHS, _ENDINGS = "/", "//"


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or any subdomain whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


class RuleTrie:
    """A trie keyed by host labels (right to left), then path segments (left to right).

    Lookup time depends on the URL length, not the number of rules. A rule's path may end
    mid-segment, so each node also stores the segment prefixes that rules end with.
    """

    def __init__(self, rules: Iterable[Rule]):
        self._root: dict = {}
        self._longest_ending = 0
        for rule in rules:
            self._add(Rule(*rule))

    def _add(self, rule: Rule) -> None:
        is_malformed = (
            not rule.host or "/" in rule.host or rule.path[:1] not in ("", "/")
        )
        if is_malformed or rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"not a valid rule: {rule}")
        host = rule.host.encode().lower().decode()
        *segments, last_segment = rule.path.split("/")
        node = self._root
        for key in [*reversed(host.split(".")), _PATHS, *segments, _ENDINGS]:
            node = node.setdefault(key, {})
        if last_segment not in node or rule.verdict == BLOCK:
            node[last_segment] = host + rule.path, rule.verdict
        self._longest_ending = max(self._longest_ending, len(last_segment))

    def longest_match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the text and verdict of the longest matching rule. Block rules win ties."""
        matches, node = [], self._root
        for label in reversed(host.split(".")):
            if (node := node.get(label)) is None:
                break
            if _PATHS in node:
                matches += self._fitting_paths(node[_PATHS], path)
        return max(
            matches, key=lambda rule: (len(rule[0]), rule[1] == BLOCK), default=None
        )

    def _fitting_paths(self, node: dict, path: str) -> Iterator[tuple[str, str]]:
        for segment in path.split("/"):
            if rules_by_prefix := node.get(_ENDINGS):
                for length in range(min(len(segment), self._longest_ending) + 1):
                    if segment[:length] in rules_by_prefix:
                        yield rules_by_prefix[segment[:length]]
            if (node := node.get(segment)) is None:
                return


def read_rules(rules_df: DataFrame) -> list[Rule]:
    """Collect distinct rules from the ``verdict``, ``host`` and ``path`` columns.

    A null path matches the whole host. Rows with a null verdict or host are dropped. Raises
    ``ValueError`` if there are more than ``MAX_RULES`` rules.
    """
    cleaned_df = (
        rules_df.select(*Rule._fields)
        .dropna(subset=["verdict", "host"])
        .fillna({"path": ""})
    )
    rows = cleaned_df.distinct().take(MAX_RULES + 1)
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules")
    return [Rule(*row) for row in rows]


def classify_urls(
    pages: DataFrame, rules: Iterable[Rule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, matched ``rule`` and ``verdict`` for each ``url``.

    The host spans from the first ``://`` to the next ``/``, ``?``, ``#`` or the end of the URL. It
    is ASCII-lowercased and includes any port or user name. The path extends to ``?``, ``#`` or the
    end and keeps its case. The longest matching rule applies, and block rules win ties. If no rule
    matches, ``rule`` is null and the verdict is ``default``. This includes URLs that are null or
    have no ``://``, which get an empty host and path.

    Each row, including duplicates, is matched independently against the broadcast trie, so there
    is no shuffle. Other columns pass through; result columns overwrite those with the same name.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    broadcast_trie = broadcast_model(pages.sparkSession, RuleTrie(rules))

    @arrow_udf(", ".join(f"{name} string" for name in _RESULT_COLUMNS))
    def classify_batch(urls: pa.Array) -> pa.Array:
        hosts, paths = pc.extract_regex(urls, _HOST_AND_PATH_PATTERN).flatten()
        hosts = pc.ascii_lower(hosts).fill_null("")
        paths = paths.fill_null("")
        matches = map(
            broadcast_trie.value.longest_match, hosts.to_pylist(), paths.to_pylist()
        )
        results = [match or (None, default) for match in matches]
        result_arrays = [
            pa.array([pair[i] for pair in results], pa.string()) for i in (0, 1)
        ]
        return pa.StructArray.from_arrays(
            [hosts, paths, *result_arrays], _RESULT_COLUMNS
        )

    return expand_struct(pages, classify_batch("url"))
