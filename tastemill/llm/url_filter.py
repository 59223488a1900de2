"""Apply host and path prefix allowlists and blocklists of any size without shuffling the pages."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.digest_array import (
    MISSING,
    SHARD_KEYS,
    DigestArray,
    MappedDigestArray,
    build_digest_array,
)
from tastemill.llm.expressions import text_or_empty, url_host, url_path

MAX_RULE_PATH = 4096

# Index codes. Each host with rules gets its own key, so hosts without rules cost only one lookup per label.
_HAS_RULES, _ALLOW, _BLOCK = 0, 1, 2


@dataclass(frozen=True)
class RuleIndex:
    """An index of URL rules, with their distinct path lengths and maximum number of host labels."""

    entries: DigestArray
    path_lengths: list[int]
    max_labels: int

    def longest_fitting(
        self, index: MappedDigestArray, hosts: pa.Array, paths: pa.Array
    ) -> pa.StructArray:
        """Return each URL's longest matching ``rule`` and whether it ``blocks``; both are null if none matches."""
        rules = np.full(len(hosts), None)
        codes = np.zeros(len(hosts), np.int8)
        lengths = np.zeros(len(hosts), int)
        for rows, keys in self._possible_rules(index, hosts, paths):
            key_codes = index.lookup(keys)
            key_lengths = pc.utf8_length(keys).to_numpy()
            is_longest = (key_codes > _HAS_RULES) & (key_lengths > lengths[rows])
            rules[rows[is_longest]] = keys.filter(is_longest).to_numpy(
                zero_copy_only=False
            )
            codes[rows[is_longest]], lengths[rows[is_longest]] = (
                key_codes[is_longest],
                key_lengths[is_longest],
            )
        is_blocked = pa.array(codes == _BLOCK, mask=lengths == 0)
        return pa.StructArray.from_arrays(
            [pa.array(rules, pa.string()), is_blocked], ["rule", "blocks"]
        )

    def _possible_rules(
        self, index: MappedDigestArray, hosts: pa.Array, paths: pa.Array
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Yield row indices and lookup keys: each indexed host suffix, longest first, with each path prefix."""
        hosts = hosts.cast(pa.string())
        paths = paths.cast(pa.string())
        reversed_labels = pc.split_pattern(
            pc.utf8_reverse(hosts), ".", max_splits=self.max_labels
        )
        n_labels = pc.list_value_length(reversed_labels).to_numpy()
        n_chars = pc.utf8_length(paths).to_numpy()
        for depth in range(min(self.max_labels, n_labels.max(initial=0)), 0, -1):
            rows = np.flatnonzero(n_labels >= depth)
            domains = pc.utf8_reverse(
                pc.binary_join(pc.list_slice(reversed_labels.take(rows), 0, depth), ".")
            )
            has_rules = index.lookup(domains) != MISSING
            for length in self.path_lengths:
                is_candidate = has_rules & (n_chars[rows] >= length)
                if not is_candidate.any():
                    break
                prefixes = pc.utf8_slice_codeunits(
                    paths.take(rows[is_candidate]), 0, length
                )
                yield rows[is_candidate], pc.binary_join_element_wise(
                    domains.filter(is_candidate), prefixes, ""
                )


def index_rules(rules: DataFrame, shard_keys: int = SHARD_KEYS) -> RuleIndex:
    """Build an index from rules with ``host``, ``path`` and ``verdict`` columns.

    A verdict is ``allow`` or ``block``; if a rule has both, ``block`` takes precedence. A path either starts with ``/``
    and has at most 4,096 characters, or is null or empty and covers the whole host. Invalid rules raise ``ValueError``.
    """
    path = text_or_empty("path")
    verdict = F.col("verdict")
    code = F.when(verdict == "allow", _ALLOW).when(verdict == "block", _BLOCK)
    is_valid = (
        text_or_empty("host").rlike(r"^[^/?#]++\z")
        & code.isNotNull()
        & path.rlike(r"^(/|\z)")
    )
    rules = rules.select(
        url_host(F.concat(F.lit("://"), "host")).alias("host"),
        path.alias("path"),
        code.alias("code"),
        (is_valid & (F.length(path) <= MAX_RULE_PATH)).alias("valid"),
    )
    n_invalid, path_lengths, max_labels = rules.agg(
        F.count_if(~F.col("valid")),
        F.collect_set(F.length("path")),
        F.max(F.size(F.split("host", r"\."))),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} rules lack a proper host, path or verdict")
    entries = rules.selectExpr(
        f"stack(2, host, {_HAS_RULES}, host || path, code) AS (key, code)"
    )
    entries_by_key = build_digest_array(
        entries.groupBy("key").agg(F.max("code").alias("code")), shard_keys
    )
    return RuleIndex(entries_by_key, sorted(path_lengths), max_labels or 0)


def classify_urls(
    pages: DataFrame, rules: RuleIndex, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest matching rule
    applies, with ties broken by the longer host. If none matches, ``rule`` is null and the verdict is ``default``.
    A null URL, or one without ``://``, has an empty host and path and matches nothing.

    All rows are preserved, including duplicates. Other columns pass through unless one of the four new columns
    overwrites them. Empty input produces an empty result.
    """
    if default not in ("allow", "block"):
        raise ValueError(f"default must be 'allow' or 'block', not {default!r}")

    @F.arrow_udf("rule string, blocks boolean")
    def match_rules(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = rules.entries.open()
        for hosts, paths in batches:
            yield rules.longest_fitting(index, hosts, paths)

    rule_match = match_rules(url_host(url), url_path(url))
    verdict = F.when(
        F.coalesce(rule_match.blocks, F.lit(default == "block")), "block"
    ).otherwise("allow")
    new_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": rule_match.rule,
        "verdict": verdict,
    }
    return pages.withColumns(new_columns)
