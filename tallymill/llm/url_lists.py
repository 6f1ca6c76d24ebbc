"""Classify captured URLs against the blocklists and allowlists in effect at fetch time.

A list's history is a timestamped change log of its patterns. A pattern is a host, which also matches
its subdomains, with an optional path, which also matches its subpaths. Scheme, user info, port,
query, fragment and host case are ignored in both patterns and URLs.

Changes and captures are unioned into one timeline and range-partitioned evenly. This avoids skew:
neither a host with a third of all captures nor a pattern with a long history ends up in one task.
Each capture is joined to one validity interval per matching pattern, never to its full history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    desc,
    element_at,
    explode,
    isnull,
    least,
    lit,
    lower,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    when,
)

from tallymill.functions.values import coalesce_unknown
from tallymill.llm.runtime import workspace
from tallymill.operators.joins import LookupTable, salted_join, union_all
from tallymill.operators.ordering import add_row_numbers, running_totals
from tallymill.sources.scratch import pin

# Supported actions in ascending priority, which breaks ties between changes with the same timestamp.
ACTIONS = ("remove", "allow", "block")

_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:]++)(?::[0-9]*+)?+(/[^?#]*+)?+(?:[?#]|\s*+$)"
)
_ENTRY_KEYS = ["list_name", "pattern"]


def _split_non_empty(text: Column, separator: str) -> Column:
    return array_remove(split(text, separator), "")


def _extract_host_labels(url_col: str) -> Column:
    return _split_non_empty(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\.")


def _extract_path_segments(url_col: str) -> Column:
    return _split_non_empty(rtrim(regexp_extract(url_col, _URL_PATTERN, 2)), "/")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Build each pattern's SCD Type 2 history: ``version``, ``action``, ``valid_from`` and ``valid_to``.

    ``changes`` has ``list_name``, ``pattern``, ``action``, ``effective_at`` and optionally ``expires_at``.
    An entry is valid from its effective time (inclusive) until it expires or its list next changes the
    pattern (exclusive); ``valid_to`` is null if neither happens. A ``remove`` starts an inactive interval.

    Changes without a host, a timestamp or a known action are dropped, and a null list name becomes
    ``unknown``. Timestamp ties are broken by action (block > allow > remove), then by latest expiry.
    Rows are deduplicated, and other columns are ignored.
    """
    expires_at = col("expires_at") if "expires_at" in changes.columns else lit(None)
    actions = lit(list(ACTIONS))
    normalized_df = changes.select(
        coalesce_unknown("list_name").alias("list_name"),
        _build_pattern(
            _extract_host_labels("pattern"), _extract_path_segments("pattern")
        ).alias("pattern"),
        col("effective_at").cast("timestamp_ntz").alias("valid_from"),
        array_position(actions, col("action")).cast("int").alias("strength"),
        expires_at.cast("timestamp_ntz").alias("expires_at"),
    )
    deduplicated_df = (
        normalized_df.filter(
            "pattern != '' and valid_from is not null and strength > 0"
        )
        .groupBy(*_ENTRY_KEYS, "valid_from")
        .agg(
            F.max(struct("strength", isnull("expires_at"), "expires_at")).alias(
                "winner"
            )
        )
    )
    versions = pin(
        add_row_numbers(deduplicated_df, ["valid_from"], _ENTRY_KEYS).withColumnRenamed(
            "place", "version"
        )
    )
    next_versions = versions.select(
        *_ENTRY_KEYS,
        (col("version") - 1).alias("version"),
        col("valid_from").alias("replaced_at"),
    )
    return versions.join(next_versions, [*_ENTRY_KEYS, "version"], "left").select(
        *_ENTRY_KEYS,
        "version",
        element_at(actions, col("winner.strength")).alias("action"),
        "valid_from",
        least("winner.expires_at", "replaced_at").alias("valid_to"),
    )


def _match_url_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each fetch to every list and pattern that matches its URL, regardless of validity period."""
    max_depths = intervals.agg(
        F.max(size(_extract_host_labels("pattern"))),
        F.max(size(_extract_path_segments("pattern"))),
    ).first()
    labels = col("labels")
    segments = col("segments")
    # Cap candidates at the depth of the deepest listed pattern to bound the fan-out for long URLs.
    host_depths = sequence(lit(1), least(size(labels), lit(max_depths[0] or 1)))
    path_depths = sequence(lit(0), least(size(segments), lit(max_depths[1] or 0)))
    pattern = _build_pattern(
        F.slice(labels, -col("host_depth"), col("host_depth")),
        F.slice(segments, 1, col("path_depth")),
    )
    candidates = (
        fetches.withColumns(
            {
                "labels": _extract_host_labels("url"),
                "segments": _extract_path_segments("url"),
            }
        )
        .filter(size(labels) > 0)
        .withColumn("host_depth", explode(host_depths))
        .withColumn("path_depth", explode(path_depths))
        .select("url", "at", "host_depth", "path_depth", pattern.alias("pattern"))
    )
    return LookupTable(
        intervals.filter("version = 1").select(*_ENTRY_KEYS), ["pattern"]
    ).join(candidates, "inner")


def _as_of_join(matches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each match to the interval active as of ``at``, using the running count of changes as its version."""
    changes = intervals.select(
        *_ENTRY_KEYS, col("valid_from").alias("at"), lit(1).alias("changes")
    )
    timeline = pin(union_all(changes, matches.withColumn("changes", lit(0))))
    counts = running_totals(
        timeline, ["at", desc("changes"), "url"], ["changes"], _ENTRY_KEYS
    )
    versioned_df = pin(
        counts.filter("changes = 0").select(
            *matches.columns, col("changes_before").alias("version")
        )
    )
    joined_df = salted_join(versioned_df, intervals, [*_ENTRY_KEYS, "version"], "inner")
    return joined_df.filter(
        "action != 'remove' and (valid_to is null or at < valid_to)"
    )


def classify_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add a ``verdict`` for each capture's ``url`` as of ``fetched_at``, plus the list entry that determined it.

    Active entries are ranked by longest host, then longest path, then block over allow, then most
    recent. The top entry's ``list_name``, ``pattern``, ``valid_from`` and ``valid_to`` are added. The
    verdict is ``blocked``, ``allowed`` or ``unlisted`` (including when the lists are empty). It is
    ``invalid`` for a null, empty or hostless URL, and otherwise ``undated`` for a null timestamp.

    All rows, including duplicates, and all columns are preserved; columns with the same names as the
    added ones are overwritten. See ``build_validity_intervals`` for the schema of ``changes``.
    """
    entry_cols = (*_ENTRY_KEYS, "valid_from", "valid_to")
    keyed_df = captures.select(
        col("url").cast("string").alias("url"),
        col("fetched_at").cast("timestamp_ntz").alias("at"),
        struct("*").dropFields("verdict", *entry_cols).alias("capture"),
    )
    with workspace(captures.sparkSession) as materialize:
        intervals = pin(build_validity_intervals(changes))
        fetches = keyed_df.select("url", "at").dropna().distinct()
        active_matches = _as_of_join(_match_url_patterns(fetches, intervals), intervals)
        is_blocked = (col("action") == "block").alias("blocks")
        precedence_key = struct(
            "host_depth",
            "path_depth",
            is_blocked,
            "valid_from",
            *_ENTRY_KEYS,
            "valid_to",
        )
        best_matches = materialize(
            active_matches.groupBy("url", "at").agg(
                F.max(precedence_key).alias("entry")
            )
        )
    verdict = (
        when(isnull("url") | (size(_extract_host_labels("url")) == 0), "invalid")
        .when(isnull("at"), "undated")
        .when(isnull("entry"), "unlisted")
        .when(col("entry.blocks"), "blocked")
        .otherwise("allowed")
    )
    # Materializing the matches isolates this join, so Spark can split partitions skewed by duplicate captures.
    joined_df = keyed_df.join(best_matches, ["url", "at"], "left")
    return joined_df.select(
        "capture.*", verdict.alias("verdict"), *[f"entry.{name}" for name in entry_cols]
    )
