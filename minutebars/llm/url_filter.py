"""URL allowlist and blocklist filtering using a sort-merge range join.

Reversing a host's labels maps the host and all its subdomains to one contiguous key interval, and
the intervals of any two hosts are either nested or disjoint. Pages and rules are sorted together by
key, and a single sweep tracks the active intervals on a stack. Neither side is broadcast, and a
task holds only the rules for the hosts on its stack, so this scales to hundreds of millions of
hosts.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from minutebars.llm.columns import ascii_lower

ALLOW, BLOCK = "allow", "block"
RANGES_PER_TASK = 16
# Together, these limits cap the split points sent to each task at about 10 MB.
MAX_RANGES = 100_000
_SPLIT_POINT_CHARS = 80

_HOST_PATH_PATTERN = r"(?s)://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` per ``url``.

    The host follows the first ``://`` and is ASCII-lowercased. The path ends at the query or
    fragment. ``rules`` has ``host``, ``path`` and ``action`` (allow or block) columns. A rule
    matches its host and all subdomains if its path is a prefix of the page's path. The longest rule
    wins, with ties going to the longer host, then to block. Unmatched pages get the ``default``.

    A null URL, or one without ``://``, has an empty host and path. Each page row is evaluated
    independently, even if its id is null or duplicated. A null rule path is treated as empty. Rules
    without a host or an action are ignored, and an unknown action raises an error. Other columns
    are ignored.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    url = F.coalesce("url", F.lit(""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_PATH_PATTERN, 2).alias("path"),
    )
    action_error = F.raise_error(
        F.concat(F.lit("unknown action in a URL rule: "), F.col("action"))
    )
    action = F.when(F.col("action").isin(ALLOW, BLOCK), F.col("action")).otherwise(
        action_error
    )
    rules = rules.filter((F.col("host") != "") & F.col("action").isNotNull()).select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        action.alias("action"),
    )
    # Salting lets the pages of a skewed host be split across ranges.
    salted_key = {"key": _key(F.col("host")), "salt": F.xxhash64("page_id", "path")}
    events = pages.unionByName(rules, allowMissingColumns=True).withColumns(salted_key)

    range_schema = events.drop("salt").withColumn("range", F.lit(0).cast("long")).schema
    return (
        events.mapInArrow(
            partial(_assign_range_partitions, cuts=_sample_split_points(events)),
            range_schema.toNullable(),
        )
        .repartition("range")
        .sortWithinPartitions("range", "key", F.col("action").isNull())
        .mapInArrow(
            _sweep_events,
            "page_id long, host string, path string, rule string, verdict string",
        )
        .fillna({"verdict": default})
    )


def _key(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``, so parent domains are key prefixes."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sample_split_points(events: DataFrame) -> list[tuple[str, int]]:
    """Randomly sample range boundaries. They affect only load balancing, not the verdicts."""
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(RANGES_PER_TASK * num_partitions, MAX_RANGES // 2)
    sampled = events.sample(sample_size / max(events.count(), sample_size), seed=0)
    split_points = sampled.select(
        F.left("key", F.lit(_SPLIT_POINT_CHARS)).alias("key"), "salt"
    )
    return sorted(map(tuple, split_points.orderBy("salt").limit(MAX_RANGES).collect()))


def _assign_range_partitions(
    batches: Iterator[pa.RecordBatch], cuts: list[tuple[str, int]]
) -> Iterator[pa.RecordBatch]:
    """Assign each page to its range and replicate each rule to every range it overlaps."""
    for batch in batches:
        row_indices, range_ids = [], []
        columns = (batch[name].to_pylist() for name in ("key", "salt", "action"))
        for row_index, (key, salt, action) in enumerate(zip(*columns, strict=True)):
            # "/" sorts directly after ".", so it gives the interval's exclusive upper bound.
            low, high = (
                ((key,), (f"{key[:-1]}/",)) if action else ((key, salt), (key, salt))
            )
            overlapping_ranges = range(
                bisect_right(cuts, low), bisect_right(cuts, high) + 1
            )
            row_indices += [row_index] * len(overlapping_ranges)
            range_ids += overlapping_ranges
        yield batch.drop_columns("salt").take(row_indices).append_column(
            "range", pa.array(range_ids)
        )


@dataclass
class _ActiveHostRules:
    """Rules for a host whose key interval contains the current sweep position."""

    key: str
    host: str
    actions: dict[str, str] = field(default_factory=dict)
    path_lengths: set[int] = field(default_factory=set)

    def add(self, path: str, action: str) -> None:
        if self.actions.get(path) != BLOCK:
            self.actions[path] = action
        self.path_lengths.add(len(path))

    def fitting(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield the rules matching ``path`` as tuples. The largest tuple takes precedence."""
        for length in self.path_lengths:
            if length <= len(path) and (action := self.actions.get(path[:length])):
                yield len(self.host) + length, len(self.host), self.host + path[
                    :length
                ], action


def _sweep_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match pages to rules in one pass over sorted events. A host's rules must come first."""
    stack: list[_ActiveHostRules] = []
    prev_range_id = None
    for batch in batches:
        rules, verdicts = [], []
        columns = (
            batch[name].to_pylist()
            for name in ("range", "key", "host", "path", "action")
        )
        for range_id, key, host, path, action in zip(*columns, strict=True):
            while stack and (
                range_id != prev_range_id or not key.startswith(stack[-1].key)
            ):
                stack.pop()
            prev_range_id = range_id
            if action:
                if not stack or stack[-1].key != key:
                    stack.append(_ActiveHostRules(key, host))
                stack[-1].add(path, action)
            else:
                matches = (
                    rule for host_rules in stack for rule in host_rules.fitting(path)
                )
                *_, rule, verdict = max(matches, default=(None, None))
                rules.append(rule)
                verdicts.append(verdict)
        pages = batch.filter(batch["action"].is_null()).select(
            ["page_id", "host", "path"]
        )
        pages = pages.append_column("rule", pa.array(rules, pa.string()))
        yield pages.append_column("verdict", pa.array(verdicts, pa.string()))
