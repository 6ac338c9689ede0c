"""Find and redact credentials using a trigram index and only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. Posting lists are bitmaps over blocks of
64 document ids, so a query takes a few bitwise operations per block and common trigrams do not
become hot keys. Each regex runs only on the candidate documents that match its query, or on all
documents if it requires no trigrams.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.evaluation import let
from shoplake.llm.corpus import unique_column_name, text_or_empty, with_text
from shoplake.llm.spans import replace_spans, prefix_scan
from shoplake.llm.trigram_query import AllOf, Query, build_trigram_query, trigrams_of
from shoplake.sources.scratch import materialize_lookup

PLACEHOLDER = "[REDACTED]"

_CHUNK_BYTES = 256
_SPANS_SCHEMA = "array<struct<start: long, rank: int, end: long, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that extracts ``group`` from each leftmost, non-overlapping regex match.

    ``pattern`` must behave the same in Python and Java, must not match the empty string, and must
    end where the capture group ends. Secrets shorter than ``min_length`` are dropped after
    matching. Spans cover only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False


# Password and key assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)

# The base rules plus other publicly documented credential formats.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: ?bearer ([\w.~+/=-]{16,})", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@\[]+)(?=@)", group=1),
)

# Reported spans include the name in an assignment, whereas redaction replaces only the value.
REPORT_RULES = tuple(replace(rule, whole_match=rule in BASE_RULES) for rule in RULES)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build ``(trigram, block, members)`` postings for lowercase ASCII ``trigrams`` (default: all).

    Bit ``i`` of ``members`` is set if a document with id ``64 * block + i`` contains the trigram.
    Duplicate ids share a bit and null ids are treated as 0, which can only add false positives.
    Persist the full index to try new rules later without reindexing.
    """

    def split_chunks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(_CHUNK_BYTES)
        )
        return F.transform(
            starts, lambda start: F.substring(data, start, _CHUNK_BYTES + 2)
        )

    trigram = F.col("trigram")
    is_ascii = (F.length(trigram) == 3) & F.is_valid_utf8(trigram)
    # Binary values can be sliced at any offset in constant time, and chunking keeps rows small.
    return (
        docs.select(
            _block_id(),
            _doc_bitmask(),
            F.explode(let(F.lower(text_or_empty()).cast("binary"), split_chunks)),
        )
        .toDF("block", "bit", "piece")
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.lit(_CHUNK_BYTES))))
        .withColumn("trigram", F.substring("piece", F.col("place"), 3).cast("string"))
        .filter(is_ascii if trigrams is None else trigram.isin(sorted(trigrams)))
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("members"))
    )


def find_candidate_blocks(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` matching any query, with a candidate bitmap per query in ``admitted``."""
    query_trigrams = sorted(set().union(*map(trigrams_of, queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    candidate_bitmaps = F.array(
        *(_evaluate_query(query, F.col("postings")) for query in queries)
    )
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", candidate_bitmaps.alias("admitted"))
        .filter(F.exists("admitted", lambda bitmap: bitmap != 0))
    )


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    column: str = "secrets",
) -> DataFrame:
    """Add ``column`` with each secret's ``(kind, start, end)``, sorted by start, then rule order.

    Spans of different kinds may overlap. Null or empty texts have no spans. Each row is verified
    against its own text, even if its id is null or duplicated. ``index`` is the result of
    ``build_trigram_index`` on ``docs``; if omitted, only the trigrams the rules need are indexed.
    """
    queries = {rule: build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if trigrams_of(queries[rule])]
    block_col = unique_column_name(docs, "block")
    bitmaps_col = unique_column_name(docs, "admitted")
    if indexed_rules:
        if index is None:
            index = build_trigram_index(
                docs, set().union(*map(trigrams_of, queries.values()))
            )
        blocks = find_candidate_blocks(
            index, [queries[rule] for rule in indexed_rules]
        ).toDF(block_col, bitmaps_col)
        docs = docs.join(
            materialize_lookup(blocks), _block_id() == F.col(block_col), "left"
        )

    def apply_rule(rank: int, rule: SecretRule) -> Column:
        if rule not in indexed_rules:
            return _match_spans(rule, rank)
        is_candidate = (
            F.col(bitmaps_col)[indexed_rules.index(rule)].bitwiseAND(_doc_bitmask())
            != 0
        )
        return F.when(is_candidate, _match_spans(rule, rank))

    spans_by_rule = F.array(
        *(apply_rule(rank, rule) for rank, rule in enumerate(rules))
    )
    matches = F.filter(
        spans_by_rule.cast(f"array<{_SPANS_SCHEMA}>"), lambda spans: spans.isNotNull()
    )
    sorted_spans = F.transform(
        F.sort_array(F.flatten(matches)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return docs.withColumn(column, sorted_spans).drop(block_col, bitmaps_col)


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace secrets with ``placeholder``, merging overlapping spans and preserving null texts."""
    secrets_col = unique_column_name(docs, "secrets")
    scanned = with_secrets(docs, rules, column=secrets_col)
    redacted = replace_spans(F.col("text"), F.col(secrets_col), placeholder)
    return with_text(scanned, redacted).drop(secrets_col)


def _block_id() -> Column:
    return F.expr("shiftright(coalesce(bigint(doc_id), 0), 6)")


def _doc_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(coalesce(bigint(doc_id), 0) & 63))")


def _evaluate_query(query: Query, postings: Column) -> Column:
    """Evaluate a trigram query against one block's posting bitmaps using bitwise AND and OR."""
    if isinstance(query, str):
        return F.coalesce(postings[query], F.lit(0))
    bitmaps = [_evaluate_query(subquery, postings) for subquery in query.parts]
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), bitmaps)
    return reduce(lambda left, right: left.bitwiseOR(right), bitmaps)


def _match_spans(rule: SecretRule, rank: int) -> Column:
    """Return the spans matched by ``rule``, or null if there are no matches.

    Spark returns the matches and the gaps between them, so offsets are their cumulative lengths.
    """
    text = text_or_empty()
    pattern = F.lit(rule.pattern)

    def build_span(span_text: Column, end: Column) -> Column:
        return F.struct(end - F.length(span_text), F.lit(rank), end, F.lit(rule.kind))

    def get_span_text(match: Column, secret: Column) -> Column:
        return F.when(
            F.length(secret) >= rule.min_length, match if rule.whole_match else secret
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        secrets = (
            F.regexp_extract_all(text, pattern, rule.group) if rule.group else matches
        )
        span_texts = F.zip_with(matches, secrets, get_span_text)
        spans = F.zip_with(span_texts, prefix_scan(lengths, add), build_span).cast(
            _SPANS_SCHEMA
        )
        valid_spans = F.filter(spans, lambda span: span.start.isNotNull())
        return F.when(F.size(matches) > 0, valid_spans)

    return let(F.regexp_extract_all(text, pattern, 0), locate_matches)
