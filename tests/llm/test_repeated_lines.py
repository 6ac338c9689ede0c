import hashlib
import random
import re
import unicodedata
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shoplake.llm import queries, repeated_lines
from shoplake.llm.repeated_lines import PARAGRAPH, TextSegmenter, remove_duplicate_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    id_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, work_done


def fold(text):
    return unicodedata.normalize("NFKC", text).casefold()


def merge_spans(spans):
    merged = []
    for start, end, *origin in sorted(spans, key=lambda span: (span[0], -span[1])):
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end, *origin])
    return tuple(map(tuple, merged))


def get_covered_positions(spans):
    return {pos for start, end, *_ in spans for pos in range(start, end)}


def extract_lines(text):
    lines = re.finditer(r"[^\n]+\n?", text or "")
    return [
        (line, normalized)
        for line in lines
        if (normalized := " ".join(fold(line[0]).split()))
    ]


def select_short_repeat_spans(text, short_repeats, line_counts, removed_positions):
    """Yield short duplicate spans to remove, given (text, span) per short duplicate line, else None."""
    for is_duplicate, adjacent_lines in groupby(short_repeats, bool):
        if is_duplicate:
            normalized_lines, spans = zip(*adjacent_lines, strict=True)
            before = text[: spans[0][0]].rstrip()
            after = text[spans[-1][1] :].lstrip()
            if (
                any(line_counts[normalized] >= 5 for normalized in normalized_lines)
                or removed_positions & {len(before) - 1, len(text) - len(after)}
                or len("".join(normalized_lines)) >= 32
                or not (before or after)
            ):
                yield from spans


def reference_removal(rows):
    """Deduplicate spans in one sequential pass, tracking every line and 50-word n-gram seen."""

    def sort_key(row):
        return id_order(row[0]), hashlib.md5((row[1] or "").encode()).digest()

    first_seen, results = {}, {}
    line_counts = Counter(
        normalized for _, text in set(rows) for _, normalized in extract_lines(text)
    )
    for row in sorted(set(rows), key=sort_key):
        doc_id, text, line_spans, short_repeats, passage_spans = (
            row[0],
            row[1] or "",
            [],
            [],
            [],
        )
        for line, normalized in extract_lines(text):
            short_repeats.append(None)
            if normalized not in first_seen:
                first_seen[normalized] = doc_id, line.start()
            elif len(normalized) >= 32:
                line_spans.append((*line.span(), *first_seen[normalized]))
            else:
                short_repeats[-1] = normalized, (*line.span(), *first_seen[normalized])
        words, removed_line_positions = list(
            re.finditer(r"\S+", text)
        ), get_covered_positions(line_spans)
        normalized_words = [fold(word[0]) for word in words]
        for pos in range(len(words) - 49):
            ngram = tuple(normalized_words[pos : pos + 50])
            start = words[pos].start()
            end = words[pos + 49].end()
            first_row, first_start, first_end = first_seen.setdefault(
                ngram, (row, start, end)
            )
            if first_row == row and start < first_end:
                continue
            if any(
                word.start() not in removed_line_positions
                for word in words[pos : pos + 50]
            ):
                passage_spans.append((start, end, first_row[0], first_start))
        line_spans += select_short_repeat_spans(
            text,
            short_repeats,
            line_counts,
            get_covered_positions(merge_spans(line_spans + passage_spans)),
        )
        removed_spans = merge_spans(line_spans + passage_spans)
        removed_positions = get_covered_positions(removed_spans)
        deduplicated_text = "".join(
            character
            for pos, character in enumerate(text)
            if pos not in removed_positions
        )
        results[row] = doc_id, row[1] and deduplicated_text, removed_spans
    return [results[row] for row in rows]


def collect_removals(result):
    rows = result.select("doc_id", "text", "removed").collect()
    return bag(
        [
            (doc_id, text, tuple(map(tuple, removed_spans)))
            for doc_id, text, removed_spans in rows
        ]
    )


def test_removes_duplicate_lines_ignoring_case_and_whitespace(spark):
    rows = [
        (2, "😀 own\nALL  rights\treserved \nok\nok"),
        (1, "ok\nAll rights reserved"),
    ]
    actual = collect_removals(
        remove_duplicate_spans(documents(spark, rows), TextSegmenter(min_characters=5))
    )
    removed_spans = (6, 28, 1, 3), (28, 31, 1, 0), (31, 33, 1, 0)
    assert actual == bag([(*rows[1], ()), (2, "😀 own\n", removed_spans)])


def test_removes_frequent_short_lines_and_keeps_rare_ones(spark):
    frequent = [(n, f"{generate_text(n, 12)}\nAll rights reserved.") for n in range(5)]
    rare = [(n, f"{generate_text(n, 12)}\nYes.") for n in (10, 11, 12, 13, 13)]
    expected = [
        frequent[0],
        *((n, f"{generate_text(n, 12)}\n") for n in range(1, 5)),
        *rare,
    ]
    assert bag(
        remove_duplicate_spans(documents(spark, frequent + rare)), "doc_id", "text"
    ) == bag(expected)


def test_removes_rare_short_lines_within_larger_duplicate(spark):
    page = f"Title\n{generate_text(1, 12)}\nMiddle\nAside\n{generate_text(2, 12)}\nEnd"
    verse = "Roses are red\nViolets are blue\nSugar is sweet\n"
    passage = generate_text(3, 50)
    originals = [(1, page), (2, "Hi\nthere"), (3, verse), (4, f"a {passage}")]
    duplicates = [
        (5, page),
        (6, "Hi\nthere"),
        (7, f"b\n{verse}c"),
        (8, f"Title\nd {passage}\nEnd\ne"),
    ]
    expected = [*originals, (5, ""), (6, ""), (7, "b\nc"), (8, "Title\nd \ne")]
    assert bag(
        remove_duplicate_spans(documents(spark, originals + duplicates)),
        "doc_id",
        "text",
    ) == bag(expected)


def test_paragraph_mode_removes_only_whole_paragraphs(spark):
    rows = [
        (1, "first line\nsecond line\n\nend"),
        (2, "first line\n \nFirst line second\nline\n"),
    ]
    actual = collect_removals(
        remove_duplicate_spans(
            documents(spark, rows), TextSegmenter(PARAGRAPH, min_characters=5)
        )
    )
    assert actual == bag([(*rows[0], ()), (2, "first line\n \n", ((13, 36, 1, 0),))])


def test_removes_inline_passages_of_at_least_fifty_words(spark):
    long = generate_text("long", 50)
    short = generate_text("short", 49)
    rows = [(1, f"a {long} b {short} c"), (2, f"😀 {long.upper()} e {short} f")]
    actual = collect_removals(remove_duplicate_spans(documents(spark, rows)))
    assert actual == bag(
        [(*rows[0], ()), (2, f"😀  e {short} f", ((2, 2 + len(long), 1, 2),))]
    )


def test_removes_entire_passage_containing_duplicate_line(spark):
    passage = f"{generate_text('before', 30)}\n{generate_text('line', 8)}\n{generate_text('after', 20)}"
    rows = [(1, f"a {passage} b"), (2, f"cc {passage} d")]
    actual = collect_removals(remove_duplicate_spans(documents(spark, rows)))
    assert actual == bag([(*rows[0], ()), (2, "cc  d", ((3, 3 + len(passage), 1, 2),))])
    assert actual == bag(reference_removal(rows))


def test_first_occurrence_of_passage_can_span_removed_lines(spark):
    line_a = generate_text("one", 30)
    line_b = generate_text("two", 30)
    rows = [
        (1, line_a),
        (2, line_b),
        (3, f"{line_a}\n{line_b}"),
        (4, f"a {line_a} {line_b} b"),
    ]
    actual = collect_removals(remove_duplicate_spans(documents(spark, rows)))
    assert (4, "a  b", ((2, 3 + len(line_a) + len(line_b), 3, 0),)) in actual
    assert actual == bag(reference_removal(rows))


def test_random_excerpts_match_reference(spark):
    rng = random.Random(0)
    source = "\n".join(
        generate_text(n, rng.choice([1, 2, 3, 8, 20, 40, 70])) for n in range(600)
    )
    words, rows = re.findall(r"\S+\s*", source), []
    for n in range(250):
        starts = rng.sample(range(len(words)), rng.randint(1, 2))
        text = "".join(
            "".join(words[start : start + rng.randint(1, 160)]) for start in starts
        )
        rows.append(
            (n // 2 or None, text.replace("\n", rng.choice(["\n", " ", "\n \n"]), 2))
        )
    assert collect_removals(remove_duplicate_spans(documents(spark, rows))) == bag(
        reference_removal(rows)
    )


def test_edge_case_rows_and_boilerplate_match_reference(spark, either_join):
    footer = generate_text("footer", 12)
    rows = EDGE_CASE_ROWS + [
        (100 + n, f"{footer}\n{generate_text(n % 40, 70)}\n{footer}")
        for n in range(120)
    ]
    shared_passage = generate_text("pasted", 40) + "\n" + generate_text("more", 40)
    rows += [
        (
            300 + n,
            f"{generate_text(-n, 9)} {shared_passage} {generate_text(f'end {n}', 9)}",
        )
        for n in range(1, 30)
    ]
    rows += [
        rows[-1],
        (400, "la " * 300),
        (401, "la " * 70),
        (402, f"{generate_text(402, 7)} " * 30),
    ]
    assert collect_removals(
        remove_duplicate_spans(with_conflicting_columns(documents(spark, rows)))
    ) == bag(reference_removal(rows))


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins to simulate a corpus with too many digests to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffles_each_ngram_of_duplicate_passage_about_once(
    spark, no_automatic_broadcast
):
    rows = [(n, f"own{n} {generate_text(n // 2, 1_049)}") for n in range(20)]
    docs = documents(spark, rows)
    ngram_count = 1_000 * len(rows)
    with work_done(spark) as metrics:
        actual = collect_removals(remove_duplicate_spans(docs))
    assert actual == bag(reference_removal(rows))
    assert ngram_count <= metrics["shuffled"] < 1.25 * ngram_count


def test_hot_passage_uses_partial_aggregation(spark):
    ngrams_df = spark.range(20_000).selectExpr(
        "named_struct('doc_id', id) AS key",
        "0 AS start",
        "if(id % 2 = 0, 0, id) AS anchor",
        "if(id % 2 = 0, 0, id) AS digest",
    )
    ranked_df = repeated_lines._with_first_occurrence(ngrams_df, divided_by="anchor")
    assert Counter(
        row.first_doc_id for row in ranked_df.collect() if row.is_repeat
    ) == {0: 9_999}
    assert "partial_min" in get_executed_plan(ranked_df)


@pytest.mark.parametrize("hot_thirds", [0, 1, 3])
def test_result_is_independent_of_hot_key_selection(spark, monkeypatch, hot_thirds):
    def fake_hot_key_predicate(df, keys):
        return F.pmod(F.xxhash64(*keys), F.lit(3)) < hot_thirds if hot_thirds else None

    monkeypatch.setattr(repeated_lines, "hot_key_test", fake_hot_key_predicate)
    line = generate_text("line", 52)
    tail = generate_text("tail", 70)
    rows = EDGE_CASE_ROWS[:-1] + [
        (20, line),
        (21, f"a {line} {tail}"),
        (None, f"b {tail} {tail} c"),
    ]
    rows += [(22, f"{line}\n{tail} d")] * 2 + [(22, f"e {tail}"), (23, "la " * 200)]
    assert collect_removals(remove_duplicate_spans(documents(spark, rows))) == bag(
        reference_removal(rows)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_duplicate_spans(no_docs).isEmpty()


def test_sample_data_matches_reference(spark, sample_dir, sample):
    expected = reference_removal(sample("documents", "doc_id", "text"))
    assert collect_removals(queries.lines_deduplicated(spark, sample_dir)) == bag(
        expected
    )
