"""Secret detection that separates live credentials from copied examples by their prevalence across owners.

Regex detectors extract candidates, and each candidate's hash is counted across the corpus by distinct repository and
owner. A value shared by unrelated owners was copied from documentation, while a random-looking value with a single
owner is probably in use. Aggregations group by hash, never by raw value, and only Spark built-in functions are used.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from fleetwear.llm.columns import (
    to_column,
    bind_once,
    pack,
    prefix_scan,
    unpack_columns,
)
from fleetwear.llm.skew import skew_aware_join
from fleetwear.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose `value_group` is a candidate secret if it has at least `min_length` characters.

    The group must end the match. Matches of a `certain` detector are always reported; other matches are reported
    only if they are classified as live and no earlier finding covers them.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0
    certain: bool = True


# Assignments to credential-like names, cloud access key IDs, long hex strings, and other long tokens with digits.
_ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, value_group=2, min_length=12),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
    Detector(
        "opaque",
        r"(?<![\w-])(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{24,}",
        certain=False,
    ),
)

# Keywords that mark a value as a placeholder, and the minimum distinct characters for a value to look random.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxxx"
)
_MIN_DISTINCT_CHARS = 6

_CHUNK_CHARS = 256


@dataclass(frozen=True)
class PrevalenceThresholds:
    """A value is an example once it has `owners` owners, or more than one owner and `repositories` repositories."""

    owners: int = 3
    repositories: int = 10


def scan_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    thresholds: PrevalenceThresholds = PrevalenceThresholds(),
) -> DataFrame:
    """Add or replace the `secrets` column: the findings in `text`, sorted by start offset and then detector order.

    Each finding has a `kind`; `start`, `value_start` and exclusive `end` offsets in code points; the number of
    `owners` and `repositories` with that value anywhere in `docs`; and a `verdict`: example, placeholder or live.
    Matches of one kind are leftmost and non-overlapping. Null text has no findings. A null owner or repository counts
    as one distinct value. All rows are preserved, and duplicate rows do not affect the counts. `docs` is read twice.
    """
    return unpack_columns(
        _with_secrets(docs, owner, repository, thresholds), secrets=col("secrets")
    )


def redact_live_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    thresholds: PrevalenceThresholds = PrevalenceThresholds(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace each value that `scan_secrets` classifies as live with `mask`, merging overlapping values.

    All rows are preserved. If there is an `n_chars` column, it is recomputed for redacted rows.
    """
    live_findings = F.filter("secrets", lambda finding: finding.verdict == "live")
    spans = transform(
        live_findings,
        lambda finding: struct(
            finding.value_start.alias("start"), finding.end.alias("end")
        ),
    )
    rows = _with_secrets(docs, owner, repository, thresholds).select(
        "row", sort_array(spans).alias("cuts")
    )
    rows = rows.select(
        "row",
        when(size("cuts") > 0, _mask_spans(col("row.text"), col("cuts"), mask)).alias(
            "new"
        ),
    )
    updated_columns = {"text": coalesce("new", "row.text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = coalesce(length("new"), "row.n_chars")
    return unpack_columns(rows, **updated_columns)


def compute_prevalence(mentions: DataFrame) -> DataFrame:
    """Count the `mentions`, distinct `repositories` and distinct `owners` of each `digest`.

    Aggregates in stages to avoid skew: even a value found in a third of the corpus never lands in a single task.
    """
    total_mentions = F.sum("mentions").alias("mentions")
    return (
        mentions.groupBy("digest", "owner", "repository")
        .agg(count("*").alias("mentions"))
        .groupBy("digest", "owner")
        .agg(total_mentions, count("*").alias("repositories"))
        .groupBy("digest")
        .agg(
            total_mentions,
            F.sum("repositories").alias("repositories"),
            count("*").alias("owners"),
        )
    )


def _with_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    thresholds: PrevalenceThresholds,
) -> DataFrame:
    rows = pack(docs, owner=to_column(owner), repository=to_column(repository))
    text = col("row.text")
    has_match = coalesce(
        text.rlike("|".join(detector.pattern for detector in DETECTORS)), lit(False)
    )
    candidates = concat(
        *[
            _extract_candidates(text, detector, rank)
            for rank, detector in enumerate(DETECTORS)
        ]
    )
    candidate_columns = {
        "candidates": candidates,
        "row_id": monotonically_increasing_id(),
    }
    matched_rows = materialize(rows.filter(has_match).withColumns(candidate_columns))
    mentions = matched_rows.select(
        "row_id", "owner", "repository", inline("candidates")
    )

    owner_count = col("owners")
    is_example = (owner_count >= thresholds.owners) | (owner_count > 1) & (
        col("repositories") >= thresholds.repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    finding = struct(
        "start",
        "rank",
        "certain",
        "kind",
        "value_start",
        "end",
        "owners",
        "repositories",
        "verdict",
    )
    findings = (
        skew_aware_join(
            mentions, materialize(compute_prevalence(mentions)), "digest", "mentions"
        )
        .withColumn("verdict", verdict)
        .filter("certain OR verdict = 'live'")
        .groupBy("row_id")
        .agg(
            bind_once(
                sort_array(collect_list(finding)), _filter_reportable_findings
            ).alias("secrets")
        )
    )
    no_findings = array().cast(findings.schema["secrets"].dataType)
    classified_rows = matched_rows.join(findings, "row_id", "left").select(
        "row", coalesce("secrets", no_findings).alias("secrets")
    )
    return (
        rows.filter(~has_match)
        .select("row", no_findings.alias("secrets"))
        .unionByName(classified_rows)
    )


def _extract_candidates(text: Column, detector: Detector, rank: int) -> Column:
    """Extract one detector's matches. End offsets are the cumulative sum of the gap and match lengths."""

    def build_candidate(match: Column, end: Column) -> Column:
        value = (
            regexp_extract(match, detector.pattern, detector.value_group)
            if detector.value_group
            else match
        )
        looks_random = size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARS
        return struct(
            (end - length(match)).alias("start"),
            (end - length(value)).alias("value_start"),
            end.alias("end"),
            lit(rank).alias("rank"),
            lit(detector.kind).alias("kind"),
            lit(detector.certain).alias("certain"),
            unhex(sha2(value, 256)).alias("digest"),
            (looks_random & ~value.rlike(_PLACEHOLDER_PATTERN)).alias("looks_live"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(
            split(text, detector.pattern, size(matches) + 1), 1, size(matches)
        )
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches, prefix_scan(offset_deltas, operator.add), build_candidate
        )

    candidates = bind_once(
        regexp_extract_all(text, lit(detector.pattern), 0), locate_matches
    )
    return F.filter(
        candidates,
        lambda candidate: candidate.end - candidate.value_start >= detector.min_length,
    )


def _filter_reportable_findings(findings: Column) -> Column:
    """Keep the findings that are `certain` or end after all earlier ones. `findings` must be sorted."""

    def keep_if_reportable(finding: Column, max_prior_end: Column) -> Column:
        return when(
            finding.certain | (finding.end > max_prior_end),
            finding.dropFields("rank", "certain"),
        )

    return array_compact(
        zip_with(
            findings,
            array_prepend(prefix_scan(findings["end"], greatest), 0),
            keep_if_reportable,
        )
    )


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each group of overlapping `spans` in the text with one mask. `spans` must be sorted.

    Spark locates a character by scanning from the start of the string, so the segments between spans are read from an
    array of short chunks. This avoids O(text length * span count) cost on long texts with many secrets.
    """
    starts = array_prepend(prefix_scan(spans["end"], greatest), 0)
    ends = array_append(spans["start"], length(text))

    def join_unmasked_segments(chunks: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            enclosing_text = array_join(
                transform(
                    sequence(first_chunk, last_chunk), lambda index: get(chunks, index)
                ),
                "",
            )
            return when(
                start <= end,
                enclosing_text.substr(start % _CHUNK_CHARS + 1, end - start),
            )

        return array_join(zip_with(starts, ends, extract_segment), mask)

    return bind_once(
        regexp_extract_all(text, lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0),
        join_unmasked_segments,
    )
