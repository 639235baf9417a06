"""Detect credentials in text with regex patterns and proximity matching, using only built-in SQL functions.

A username, host or random-looking string is harmless alone, but is treated as part of a credential when a
counterpart appears nearby, such as a password next to a username.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exists,
    explode,
    expr,
    floor,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from wardsight.llm.frames import (
    MAX_BROADCAST_KEYS,
    row_key,
    unique_column_name,
    join_skewed_lookup,
)
from wardsight.runtime import checkpoint_df


class SecretPattern(NamedTuple):
    """A detection pattern for one kind of span. Matches are found left to right and do not overlap."""

    kind: str
    role: str
    strong: bool
    """Whether a match is reported even without a nearby counterpart."""
    regex: str
    cues: tuple[str, ...] = ()
    """Prefilter: the regex runs only on texts containing one of these strings. It cannot affect results otherwise."""
    min_value: int = 0
    """Minimum length of the second capture group. Matches with a shorter value are dropped."""


STRONG, WEAK = True, False

_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9])"
_HOST = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"
_VALUE_CHAR = r"""[^\s"',;&]"""
_ASSIGNMENT_MARKERS = (":", "=")
_COUNTERPART_MARKERS = (*_ASSIGNMENT_MARKERS, "AKIA")

PATTERNS = (
    SecretPattern(
        "assign",
        "secret",
        STRONG,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_REGEX}([A-Za-z0-9+/_.=-]+)",
        _ASSIGNMENT_MARKERS,
        min_value=8,
    ),
    SecretPattern("access", "identifier", STRONG, "AKIA[A-Z0-9]{12,}", ("AKIA",)),
    SecretPattern("hex", "secret", STRONG, "[0-9a-f]{32,}"),
    SecretPattern(
        "account",
        "identifier",
        WEAK,
        rf"(?i){_LEFT_BOUNDARY}(?:user(?:_?name)?|login|uid|(?:client|account|app|key)_?id){_ASSIGNMENT_REGEX}{_VALUE_CHAR}{{2,}}"
        r"|(?<=://)[^\s:/@]++(?=:[^\s/@]++@)",
        _ASSIGNMENT_MARKERS,
    ),
    SecretPattern(
        "passphrase",
        "secret",
        WEAK,
        rf"(?i){_LEFT_BOUNDARY}(?:pass(?:word|wd|phrase)?|pwd|pin|secret){_ASSIGNMENT_REGEX}{_VALUE_CHAR}{{3,}}"
        r"|(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]++(?=@)",
        _ASSIGNMENT_MARKERS,
    ),
    SecretPattern(
        "opaque",
        "secret",
        WEAK,
        r"(?<![\w+/.:-])(?=[\w+/-]{20})(?=[\w+/-]*?[a-z])(?=[\w+/-]*?[A-Z])(?=[\w+/-]*?[0-9])[\w+/-]++={0,2}",
        _COUNTERPART_MARKERS,
    ),
    SecretPattern(
        "endpoint",
        "endpoint",
        WEAK,
        rf"(?<=://)(?![^\s/@]*+@){_HOST}|(?<=@)(?<=://[^\s/@]{{1,256}}@){_HOST}"
        rf"|(?i){_LEFT_BOUNDARY}(?:host(?:name)?|server|endpoint){_ASSIGNMENT_REGEX}(?![a-z]++://){_HOST}",
        _ASSIGNMENT_MARKERS,
    ),
    # A blank line or a `[section]` heading starts a new scope.
    SecretPattern(
        "boundary",
        "boundary",
        WEAK,
        r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}\][\x20\t\r]*+\n)",
        _COUNTERPART_MARKERS,
    ),
)
STRONG_KINDS = tuple(pattern.kind for pattern in PATTERNS if pattern.strong)
MASK = "[REDACTED]"

_PAGE_SIZE = 1024


def scan_secrets(
    docs: DataFrame,
    max_distance: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row: ``start, end, kind`` findings sorted by start, then pattern order.

    Strong matches are always reported. A weak match is reported only if the same scope has a non-overlapping
    counterpart within ``max_distance`` characters: an identifier or endpoint for a secret, and a secret for either of
    those. Weak matches contained in a strong span are omitted. Offsets are in code points, with an exclusive end.

    Null and empty texts have no spans, and long texts are not truncated. Rows with null or duplicate ids each get the
    spans of their own text. Other columns are ignored. Empty input returns no rows.
    """
    scanned_df = _scan_patterns(docs, id_col, text_col)
    sorted_findings = sort_array(
        collect_list(struct("start", "pattern", "end", "kind"))
    )
    spans = transform(sorted_findings, lambda span: span.dropFields("pattern"))
    spans_df = (
        _resolve_findings(scanned_df, max_distance)
        .groupBy("key")
        .agg(spans.alias("spans"))
    )
    # Shuffle only rows with a match, and salt the join with the input partition id to spread duplicate rows.
    matched_df = scanned_df.filter("matches IS NOT NULL").select(
        "key", spark_partition_id().alias("origin")
    )
    unmatched_df = scanned_df.filter("matches IS NULL").select("key")
    result_df = join_skewed_lookup(
        matched_df, spans_df, "key", "origin", "left"
    ).unionByName(unmatched_df, allowMissingColumns=True)
    return result_df.select(
        col("key.id").alias("doc_id"), coalesce("spans", array()).alias("spans")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    max_distance: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace the spans reported by ``scan_secrets`` with ``mask``, preserving all rows and columns.

    Overlapping or adjacent spans are replaced by a single mask.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start", "pattern")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    findings_df = _resolve_findings(
        _scan_patterns(docs, id_col, text_col), max_distance
    ).withColumn("masked_to", F.max("end").over(preceding_window))
    gap = expr(
        "if(start <= masked_to, NULL, named_struct('start', nvl(masked_to, 0), 'end', start))"
    )
    edits = struct(
        sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
    )
    key_col = unique_column_name(docs, "key")
    edits_col = unique_column_name(docs, "edits")
    edits_df = checkpoint_df(
        findings_df.groupBy("key").agg(edits).toDF(key_col, edits_col)
    )
    can_broadcast = (
        edits_df.agg(F.sum(size(f"{edits_col}.gaps"))).first()[0] or 0
    ) <= MAX_BROADCAST_KEYS
    joined_df = docs.join(
        broadcast(edits_df) if can_broadcast else edits_df,
        row_key(id_col, text_col) == col(key_col),
        "left",
    )
    text, edits = col(text_col), col(edits_col)
    masked_text = when(edits.isNull(), text).otherwise(
        _apply_mask(text, edits["gaps"], edits["tail"], mask)
    )
    return joined_df.withColumn(text_col, masked_text).drop(key_col, edits_col)


def _scan_patterns(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Scan the texts in a single pass and return each row's key and match metadata, without the matched text."""
    text = coalesce(col(text_col), lit(""))
    matches = concat(
        *(_find_matches(text, index, pattern) for index, pattern in enumerate(PATTERNS))
    )
    scanned_df = docs.select(
        row_key(id_col, text_col).alias("key"), matches.alias("matches")
    )
    # Most texts match host or boundary patterns, but these cannot produce a finding without a secret or strong match.
    trigger_indices = [
        index
        for index, pattern in enumerate(PATTERNS)
        if pattern.strong or pattern.role == "secret"
    ]
    has_trigger = exists(
        "matches", lambda match: match["pattern"].isin(trigger_indices)
    )
    return checkpoint_df(
        scanned_df.withColumn("matches", when(has_trigger, col("matches")))
    )


def _find_matches(text: Column, pattern_index: int, pattern: SecretPattern) -> Column:
    """Return an array of the matches of ``pattern`` in ``text``.

    Spark has no function for the offsets of all matches, so each match records its length and the gap before it.
    """

    def build_match_struct(gap: Column, match: Column) -> Column:
        value = regexp_extract(match, pattern.regex, 2) if pattern.min_value else match
        is_valid = F.length(value) >= pattern.min_value
        return struct(
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            is_valid.alias("valid"),
        )

    def add_indices(match: Column, match_index: Column) -> Column:
        return match.withField("pattern", lit(pattern_index)).withField(
            "place", match_index
        )

    match_structs = zip_with(
        split(text, pattern.regex),
        regexp_extract_all(text, lit(pattern.regex), 0),
        build_match_struct,
    )
    matches = transform(
        F.filter(match_structs, lambda match: match["length"].isNotNull()), add_indices
    )
    passes_prefilter = (
        reduce(or_, map(text.contains, pattern.cues)) if pattern.cues else lit(True)
    )
    return when(passes_prefilter & text.rlike(pattern.regex), matches).otherwise(
        array()
    )


def _resolve_findings(scanned_df: DataFrame, max_distance: int) -> DataFrame:
    """Return all strong matches, plus the weak matches that a range join links to a counterpart."""
    matches_df = _explode_matches(scanned_df)

    def explode_bins(margin: int) -> Column:
        # Intervals within max_distance share a bin, and each bin holds few matches, so the join scales linearly.
        first_bin, last_bin = (
            floor(bound / max(max_distance, 1))
            for bound in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first_bin, last_bin)).alias("cell")

    weak_df = matches_df.filter("NOT strong AND NOT subsumed").select(
        "*", explode_bins(max_distance)
    )
    counterparts_df = matches_df.select(
        "key", "scope", explode_bins(0), struct("role", "start", "end").alias("other")
    )
    linked_df = weak_df.join(counterparts_df, ["key", "scope", "cell"]).filter(
        expr("(role = 'secret') != (other.role = 'secret')")
        & expr("greatest(other.start - end, start - other.end)").between(
            0, max_distance
        )
    )
    columns = ["key", "pattern", "kind", "start", "end"]
    return (
        matches_df.filter("strong")
        .select(columns)
        .union(linked_df.select(columns).distinct())
    )


def _explode_matches(scanned_df: DataFrame) -> DataFrame:
    """Return one row per valid match, with its offsets and scope."""
    matches_df = (
        scanned_df.select("key", inline("matches")).distinct().repartition("key")
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy("key", "pattern").orderBy("place")
    )
    pattern_columns = {
        name: lit([getattr(pattern, name) for pattern in PATTERNS])[col("pattern")]
        for name in ("kind", "role", "strong")
    }
    spans_df = matches_df.withColumns(
        {"start": end - col("length"), "end": end, **pattern_columns}
    ).filter("valid")
    running_window = Window.partitionBy("key").orderBy("start", "pattern")
    scope = count_if(col("role") == "boundary").over(running_window)
    is_subsumed = F.max(expr("if(strong, end, 0)")).over(running_window) >= col("end")
    return spans_df.withColumns({"scope": scope, "subsumed": is_subsumed}).filter(
        "role != 'boundary'"
    )


def _apply_mask(text: Column, gaps: Column, tail_start: Column, mask: str) -> Column:
    """Concatenate each unmasked gap followed by ``mask``, then append the text from ``tail_start`` onwards.

    Locating a character offset in UTF-8 requires a scan from the start, so gaps are extracted from fixed-size pages
    rather than from the full text.
    """

    def extract_gap(pages: Column, gap: Column) -> Column:
        length = gap["end"] - gap["start"]
        covering_pages = F.slice(
            pages, floor(gap["start"] / _PAGE_SIZE) + 1, floor(length / _PAGE_SIZE) + 2
        )
        return substring(
            array_join(covering_pages, ""), gap["start"] % _PAGE_SIZE + 1, length
        )

    wrapped_pages = array(regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}+"), 0))
    unmasked_segments = transform(
        wrapped_pages,
        lambda pages: transform(gaps, lambda gap: extract_gap(pages, gap)),
    )[0]
    return array_join(
        array_append(unmasked_segments, substr(text, tail_start + 1)), mask
    )
