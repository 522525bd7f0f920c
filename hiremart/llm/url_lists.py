"""Point-in-time filtering of captured pages against URL allowlists and blocklists.

Domain ownership changes, so the current list can misclassify old captures. Timestamped entries are
converted to validity intervals, and an as-of join finds the interval active at each fetch time.

A pattern is a domain, which also matches its subdomains, and an optional path, which also matches
its subpaths: ``example.org`` or ``example.org/forum``. In both patterns and URLs, the scheme, user,
port, query, fragment and empty path segments are ignored, and the host is case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    least,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
)

from hiremart.operators.joins import join_lookup
from hiremart.operators.ordering import with_previous_non_null
from hiremart.runtime.scratch import materialize

# In ascending priority, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_SCHEME_AND_USER = r"(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
_URL = rf"^\s*{_SCHEME_AND_USER}(?<host>\[[^\]]*\]|[^/?#:\s]*)[^/?#]*(?<path>[^?#\s]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (``pattern``, ``action``, ``effective_at``) to non-overlapping intervals.

    An entry is valid from ``effective_at``, inclusive, until the pattern's next entry; ``valid_to``
    is null for the last one. A ``remove`` only closes the previous interval. Entries with a null
    field, an unknown action or no host are ignored, and duplicates are dropped.
    """
    labels, segments = _split_url("pattern")
    is_valid = col("action").isin(*ACTIONS) & col("effective_at").isNotNull()
    priority = array_position(lit(list(ACTIONS)), col("action"))
    deduped = (
        entries.filter(is_valid & (size(labels) > 0))
        .select(_pattern(labels, segments).alias("pattern"), "action", "effective_at")
        .groupBy("pattern", col("effective_at").alias("valid_from"))
        .agg(max_by("action", priority).alias("action"))
    )
    start = col("valid_from")
    intervals = with_previous_non_null(
        deduped, ["pattern"], [start.desc()], start, "valid_to"
    )
    return intervals.filter("action != 'remove'").select(
        "pattern", "action", "valid_from", "valid_to"
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify captures (``page_id``, ``url``, ``fetched_at``) by the entries active at fetch time.

    The most specific active entry applies: the one with the longest domain, then the longest path.
    Returns the three columns, ``blocked``, and that entry's ``pattern``, ``action``, ``valid_from``
    and ``valid_to``. If no entry matches, the entry columns are null and ``blocked`` is false. A
    null timestamp or a null or unparseable URL never matches. Each input row produces one output
    row, including duplicates. Other columns are ignored.

    The join is range-partitioned by pattern and time to avoid skew from very large sites.
    """
    intervals = materialize(build_validity_intervals(entries))
    row_id = monotonically_increasing_id().alias("row")
    indexed = materialize(captures.select("page_id", "url", "fetched_at", row_id))
    entry = struct("pattern", "action", "valid_from", "valid_to")
    starts = intervals.select(
        "pattern", col("valid_from").alias("at"), entry.alias("entry")
    )
    timeline = starts.unionByName(
        _match_url_patterns(indexed, intervals), allowMissingColumns=True
    )
    # Interval starts have a null ``row``, so they sort before captures with the same timestamp.
    matched = with_previous_non_null(
        timeline, ["pattern"], ["at", "row"], col("entry"), "latest"
    )
    best_matches = (
        matched.filter("row IS NOT NULL AND latest IS NOT NULL")
        .filter("latest.valid_to IS NULL OR at < latest.valid_to")
        .groupBy("row")
        .agg(max_by("latest", struct("n_labels", "n_segments")).alias("entry"))
    )
    is_blocked = col("entry.action").eqNullSafe("block").alias("blocked")
    return indexed.join(best_matches, "row", "left").select(
        "page_id", "url", "fetched_at", is_blocked, "entry.*"
    )


def _match_url_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each timestamped capture to the listed patterns that match its URL."""
    patterns = materialize(intervals.select("pattern").distinct())
    # Cap candidates at the longest listed pattern to bound the number of join keys per URL.
    max_labels, max_segments = patterns.select(
        [coalesce(F.max(size(parts)), lit(0)) for parts in _split_url("pattern")]
    ).first()

    def explode_lengths(array_col: str, max_length: int) -> Column:
        return explode(sequence(lit(0), least(size(array_col), lit(max_length))))

    domain = F.slice("labels", size("labels") - col("n_labels") + 1, col("n_labels"))
    pattern = _pattern(domain, F.slice("segments", 1, col("n_segments")))
    candidates = (
        captures.filter("url IS NOT NULL AND fetched_at IS NOT NULL")
        .withColumns(dict(zip(("labels", "segments"), _split_url("url"))))
        .withColumn("n_labels", explode_lengths("labels", max_labels))
        .filter("n_labels > 0")
        .withColumn("n_segments", explode_lengths("segments", max_segments))
        .withColumns({"pattern": pattern, "at": col("fetched_at")})
        .select("pattern", "at", "row", "n_labels", "n_segments")
    )
    return join_lookup(candidates, patterns, ["pattern"], spread_by="row", how="inner")


def _split_url(url_col: str) -> tuple[Column, Column]:
    """Split a URL column into host labels and path segments."""
    host = lower(regexp_extract(url_col, _URL, 1))
    path = regexp_extract(url_col, _URL, 2)
    return array_remove(split(host, r"\."), ""), array_remove(split(path, "/"), "")


def _pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)
