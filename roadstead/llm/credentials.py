"""Detect secrets in text by pattern matching and by pairing the parts of a credential.

A short password, a random-looking token, a username or a host is too weak a signal to report on its
own. It is reported when a complementary candidate occurs nearby in the same scope. Detection uses
only built-in Spark expressions and shuffles match offsets rather than text.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstead.llm.documents import document_key, keyed_texts, sanitize_text
from roadstead.operators.shaping import salted_join
from roadstead.scratch import prepare_lookup_table, checkpoint_to_parquet

MAX_PAIR_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"

STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "password", "opaque", "account", "endpoint")

# Maps each identifier or endpoint kind to the secret kinds it pairs with to form a credential.
_COMPLEMENTARY_KINDS = {
    "access": ("assign", "hex", "password", "opaque"),
    "account": ("assign", "hex", "password", "opaque"),
    "endpoint": ("assign", "password"),
}


class _DetectionRule(NamedTuple):
    """Matches a `value` of at least `shortest` characters preceded by the `lead` pattern."""

    kind: str
    lead: str
    value: str
    shortest: int = 1


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_NOT_TEMPLATE_LOOKAHEAD = r"(?![$%*<\[{])"
_BASE64_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
_MIXED_CHARS_LOOKAHEAD = f"(?={_BASE64_CHAR_PATTERN}*?[a-z])(?={_BASE64_CHAR_PATTERN}*?[A-Z])(?={_BASE64_CHAR_PATTERN}*?[0-9])"
_HOST_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?"

# Primary rules run on every document.
_PRIMARY_RULES = (
    _DetectionRule(
        "assign",
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        "[A-Za-z0-9+/_.=-]+",
        8,
    ),
    _DetectionRule("access", "", "AKIA[A-Z0-9]{12,}"),
    _DetectionRule("hex", "", "[0-9a-f]{32,}"),
    _DetectionRule(
        "password",
        f"(?i:pass(?:word|wd)?|pwd|secret|(?:secret|access|account)_?key){_ASSIGNMENT_PATTERN}",
        _NOT_TEMPLATE_LOOKAHEAD + r"""[^\s"';,&]{3,}""",
    ),
    _DetectionRule(
        "password", r"://[^\s:/@]*:", _NOT_TEMPLATE_LOOKAHEAD + r"[^\s/@]+(?=@)"
    ),
    _DetectionRule(
        "opaque",
        f"(?<!{_BASE64_CHAR_PATTERN})(?={_BASE64_CHAR_PATTERN}{{20}}){_MIXED_CHARS_LOOKAHEAD}",
        f"{_BASE64_CHAR_PATTERN}+=*",
    ),
)

# Context rules run only on documents that match a primary rule. A scope ends at a blank
# line, a `[section]` heading or a `---` divider.
_CONTEXT_RULES = (
    _DetectionRule(
        "account",
        f"(?i:user(?:name|[_ ]?id)?|login|uid|(?:client|key)_?id|account_?(?:s?id|name)){_ASSIGNMENT_PATTERN}",
        "[A-Za-z0-9_.@-]{2,}",
    ),
    _DetectionRule("account", "://", r"[^\s:/@]+(?=:[^\s/@]+@)"),
    _DetectionRule("account", "", "ASIA[A-Z0-9]{16}"),
    _DetectionRule(
        "endpoint",
        f"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?![a-z]+://)",
        _HOST_PATTERN,
    ),
    _DetectionRule("endpoint", r"://(?:[^\s/@]*@)?", _HOST_PATTERN),
    _DetectionRule("scope", "", r"\n(?=[ \t\r]*\n|\[[\w .-]+\]\r?\n|---)"),
)

_RULES = (*_PRIMARY_RULES, *_CONTEXT_RULES)


def _match_rule(rule: _DetectionRule) -> Column:
    """Return each match's length, value length and end offset relative to the previous match."""
    pattern = F.lit(f"{rule.lead}({rule.value})")
    segments = F.arrays_zip(
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, 1).alias("value"),
    )
    matches = F.transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()),
        lambda segment, index: F.struct(
            F.lit(_RULES.index(rule)).alias("rule"),
            index.alias("number"),
            (F.length(segment["gap"]) + F.length(segment["whole"])).alias("advance"),
            F.length(segment["whole"]).alias("width"),
            F.length(segment["value"]).alias("size"),
        ),
    )
    return F.when(F.rlike("text", pattern), matches).otherwise(F.array())


def _scan_documents(docs: DataFrame) -> DataFrame:
    """Return the `matches` of all rules for each row. This is the only scan of the text."""
    primary_df = keyed_texts(docs).withColumn(
        "leading", F.concat(*map(_match_rule, _PRIMARY_RULES))
    )
    matches = F.when(
        F.size("leading") > 0, F.concat("leading", *map(_match_rule, _CONTEXT_RULES))
    )
    return checkpoint_to_parquet(
        primary_df.select("document", matches.alias("matches"))
    )


def _extract_candidates(scanned_df: DataFrame) -> DataFrame:
    """Return candidates with their `scope`, dropping weak duplicates of an earlier rule's span."""
    matches_df = (
        scanned_df.select("document", F.inline("matches"))
        .distinct()
        .repartition("document")
    )
    rule_window = Window.partitionBy("document", "rule").orderBy("number")
    document_window = Window.partitionBy("document").orderBy("end", "size", "rule")
    kinds, _, _, min_lengths = zip(*_RULES)
    candidates_df = (
        matches_df.withColumn("end", F.sum("advance").over(rule_window))
        .filter(F.col("size") >= F.lit(list(min_lengths))[F.col("rule")])
        .withColumns(
            {"start": F.expr("end - size"), "kind": F.lit(list(kinds))[F.col("rule")]}
        )
        .withColumn("scope", F.count_if(F.col("kind") == "scope").over(document_window))
        .withColumn("previous", F.lag(F.struct("start", "end")).over(document_window))
        .filter(
            F.col("kind").isin(*STRONG_KINDS)
            | F.expr("NOT previous <=> struct(start, end)")
        )
        .filter("kind != 'scope'")
    )
    return checkpoint_to_parquet(
        candidates_df.select("document", "scope", "kind", "start", "end", "width")
    )


def _links(candidates_df: DataFrame, max_distance: int) -> DataFrame:
    """Pair candidates with a range join, binned by `max_distance` to limit comparisons."""
    if max_distance < 1:
        raise ValueError("reach must be at least 1")
    candidate = F.struct("kind", "start", "end")
    end_bin = F.floor(F.col("end") / max_distance)
    probe_bins = F.explode(F.array(end_bin, end_bin + 1)).alias("cell")
    left_df = candidates_df.select(
        "document", "scope", probe_bins, candidate.alias("first")
    )
    start_bin = F.floor(F.col("start") / max_distance).alias("cell")
    right_df = candidates_df.select(
        "document", "scope", start_bin, candidate.alias("second")
    )
    kind_pairs = [
        (kind, secret)
        for kind, secrets in _COMPLEMENTARY_KINDS.items()
        for secret in secrets
    ]
    allowed_pairs = [
        " ".join(order) for pair in kind_pairs for order in (pair, pair[::-1])
    ]
    return (
        left_df.join(right_df, ["document", "scope", "cell"])
        .filter(F.expr("second.start - first.end").between(0, max_distance))
        .filter(F.concat_ws(" ", "first.kind", "second.kind").isin(allowed_pairs))
        .select("document", "first", "second")
    )


def find_credential_pairs(
    docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return complementary pairs (`first`, `second`) within `max_distance` in the same scope."""
    return _links(_extract_candidates(_scan_documents(docs)), max_distance)


def _collect_secret_spans(
    scanned_df: DataFrame, max_distance: int, whole_assignments: bool = False
) -> DataFrame:
    candidates_df = _extract_candidates(scanned_df)
    is_strong = F.col("kind").isin(*STRONG_KINDS)
    start = F.expr("end - width AS start") if whole_assignments else "start"
    strong_df = candidates_df.filter(is_strong).select("document", "kind", start, "end")
    paired_df = _links(candidates_df, max_distance).select(
        "document", F.inline(F.array("first", "second"))
    )
    weak_df = paired_df.filter(~is_strong)
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", rank, "end", "kind")))
    spans = F.transform(sorted_spans, lambda span: span.dropFields("rank"))
    return strong_df.unionByName(weak_df).groupBy("document").agg(spans.alias("spans"))


def find_secrets(
    docs: DataFrame,
    max_distance: int = MAX_PAIR_DISTANCE,
    whole_assignments: bool = False,
) -> DataFrame:
    """Return the `document` key and any secret `spans` for each row of `docs` (`doc_id`, `text`).

    A span is (`start`, `end`, `kind`) in code points, end exclusive. Spans are sorted by start,
    then in `KINDS` order, and may overlap. Strong kinds are always reported. The others need a
    complementary candidate within `max_distance` characters, in the same paragraph or section.

    An `assign` span covers the assigned value. With `whole_assignments` it starts at the keyword,
    such as `token`, instead; distances between candidates are still measured from the value.

    Null or empty text has no spans. Rows with duplicate or null ids are each evaluated on their
    own text, and duplicate rows are preserved in the output.
    """
    scanned_df = _scan_documents(docs)
    spans_df = _collect_secret_spans(scanned_df, max_distance, whole_assignments)
    joined_df = salted_join(
        scanned_df.select("document"), spans_df, ["document"], "left"
    )
    return joined_df.withColumn("spans", F.coalesce("spans", F.array()))


def _unredacted_segments(spans_df: DataFrame) -> DataFrame:
    """Return, per document, the gap before each merged span and the end offset of the last span."""
    span_window = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.expr("reached IS NULL OR start > reached")
    gap = F.struct(F.zeroifnull("reached").alias("start"), F.col("start").alias("end"))
    return (
        spans_df.select("document", F.inline("spans"))
        .withColumn("reached", prev_max_end)
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_list(F.when(starts_new_span, gap))).alias("gaps"),
            F.max("end").alias("rest"),
        )
    )


def redact_secrets(
    docs: DataFrame,
    max_distance: int = MAX_PAIR_DISTANCE,
    placeholder: str = PLACEHOLDER,
    length: str | None = None,
) -> DataFrame:
    """Replace each merged secret span in `text` with `placeholder`, keeping all rows and columns.

    `length` names a text length column to update after redaction. Rows without a secret,
    including those with null text, are unchanged.
    """
    segments_df = prepare_lookup_table(
        _unredacted_segments(_collect_secret_spans(_scan_documents(docs), max_distance))
    )

    def redact_text(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(utf32_text, 4 * start + 1, 4 * (end - start))

        replacement = F.encode(F.lit(placeholder), "UTF-32")
        # Prepend a space so the decoder does not treat a leading U+FEFF as a byte order mark.
        space = F.encode(F.lit(" "), "UTF-32")
        leading_segments = F.transform(
            segments_df["gaps"],
            lambda gap: F.concat(slice_text(gap.start, gap.end), replacement),
        )
        segments = F.array_append(
            leading_segments, slice_text(segments_df["rest"], F.length(utf32_text) / 4)
        )
        decoded = F.transform(
            segments, lambda segment: F.decode(F.concat(space, segment), "UTF-32")
        )
        return F.array_join(
            F.transform(decoded, lambda text: F.substr(text, F.lit(2))), ""
        )

    # UTF-32 is fixed width, so slicing does not have to count characters from the start.
    redacted = F.transform(
        F.array(F.encode(sanitize_text(docs["text"]), "UTF-32")), redact_text
    )[0]
    updates = {"text": redacted} | ({length: F.length(redacted)} if length else {})

    def build_output_column(name: str) -> Column:
        original = docs[f"`{name.replace('`', '``')}`"]
        if name not in updates:
            return original
        return (
            F.when(segments_df["rest"].isNull(), original)
            .otherwise(updates[name])
            .alias(name)
        )

    joined_df = docs.join(
        segments_df, document_key(docs) == segments_df["document"], "left"
    )
    return joined_df.select(*map(build_output_column, docs.columns))
