"""URL filtering against an arbitrarily large list of allow and block rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix form an interval in
sort order. These intervals are nested or disjoint, so one sweep over the sorted rules and URLs, with a stack of open
rules, finds every match. The first sweep finds the rule hosts that match a URL, and the second finds the longest
matching path for each. Keys are range-partitioned and swept independently, so a hot host spans many partitions.
"""

import string
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    least,
    left,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    translate,
    xxhash64,
)

from fleetwear.llm.columns import to_column, pack, unpack_columns
from fleetwear.llm.skew import range_partition, salted_join
from fleetwear.operators.joins import shuffle_partitions
from fleetwear.sources.scratch import materialize

RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first `://` up to `/`, `?`, `#` or the end, with ASCII letters lowercased.

    Returns an empty string if the URL is null or has no `://`.
    """
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to `?`, `#` or the end."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    salt_by: Column | str = "page_id",
) -> DataFrame:
    """Add or replace the `host` and `path` of each row's `url`, the best matching `rule` and its `verdict`.

    A rule matches its `host` and all subdomains if the URL's path starts with its `path`. The longest rule takes
    precedence, then the longer host, then 'block' over 'allow'. If none matches, the rule is null and the verdict is
    `default`. Rules without a host or verdict are ignored, and a rule without a path matches every path. All rows are
    preserved; rows that share a URL are salted by `salt_by` to avoid skew.
    """
    normalized_rules = (
        rules.filter("host != '' AND verdict IS NOT NULL")
        .groupBy(
            _lower_ascii(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
        )
        .agg(F.max("verdict").alias("verdict"))
    )
    normalized_rules = materialize(
        normalized_rules.withColumn("key", _reverse_host(col("host")))
    )
    rows = pack(
        pages,
        host=url_host("url"),
        path=url_path("url"),
        spread=xxhash64(to_column(salt_by)),
    )
    distinct_urls = materialize(rows.select("host", "path").distinct())

    host_matches = prefix_join(
        distinct_urls.select(
            _reverse_host(col("host")).alias("key"),
            struct("host", "path").alias("probe"),
        ),
        normalized_rules.select("key", col("key").alias("match")).distinct(),
    )
    rule_name = concat("host", "path")
    precedence = length(rule_name).alias("length"), length("host").alias("host_length")
    rule = struct(*precedence, rule_name.alias("rule"), "verdict")
    path_matches = prefix_join(
        materialize(
            host_matches.select(
                concat_ws("/", "match", "probe.path").alias("key"), "probe"
            )
        ),
        normalized_rules.select(
            concat_ws("/", "key", "path").alias("key"), rule.alias("match")
        ),
        longest_only=True,
    )
    best_matches = path_matches.groupBy("probe.host", "probe.path").agg(
        F.max("match").alias("winner")
    )
    return unpack_columns(
        salted_join(rows, best_matches, ["host", "path"], "spread"),
        host=col("host"),
        path=col("path"),
        rule=col("winner.rule"),
        verdict=coalesce("winner.verdict", lit(default)),
    )


def prefix_join(
    probes: DataFrame, prefixes: DataFrame, longest_only: bool = False
) -> DataFrame:
    """Pair each `probe` with the `match` of every `prefixes` row whose unique `key` is a prefix of the probe's `key`.

    An interval that is still open at the start of a range partition is a prefix of that partition's first key. These
    prefixes are looked up and replicated at the start of the partition.
    """
    partitioned = range_partition(
        prefixes.unionByName(probes, allowMissingColumns=True), "key", "probe"
    )
    max_prefix_length = prefixes.agg(F.max(length("key"))).first()[0] or 0
    prefix_lengths = sequence(lit(0), least(length("first"), lit(max_prefix_length)))
    open_prefixes = (
        partitioned.groupBy("range")
        .agg(F.min("key").alias("first"))
        .select("range", "first", explode(prefix_lengths).alias("length"))
        .select("range", left("first", "length").alias("key"))
        .join(prefixes, "key")
    )
    return (
        partitioned.unionByName(open_prefixes, allowMissingColumns=True)
        .repartitionById(shuffle_partitions(partitioned), "range")
        .sortWithinPartitions("key", col("match").isNull())
        .select("key", "probe", "match")
        .mapInArrow(
            partial(_match_sorted_prefixes, longest_only),
            partitioned.select("probe", "match").schema,
        )
    )


def _match_sorted_prefixes(
    longest_only: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stack = []
    for batch in batches:
        row_indices, matches = [], []
        for row_index, (key, match) in enumerate(
            zip(batch["key"].to_pylist(), batch["match"].to_pylist())
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if match is None:
                for _, active_match in stack[-1:] if longest_only else stack:
                    row_indices.append(row_index)
                    matches.append(active_match)
            elif not stack or stack[-1][0] != key:
                stack.append((key, match))
        probes = batch["probe"].take(pa.array(row_indices, pa.int64()))
        yield pa.record_batch(
            {"probe": probes, "match": pa.array(matches, batch["match"].type)}
        )


def _reverse_host(host: Column) -> Column:
    """Turn `www.example.org` into `org.example.www.`; the trailing dot stops `example.org` matching `example2.org`."""
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
