"""Remove the lines or paragraphs that a corpus has already had, by hashing each of them.

A passage that was pasted into the middle of different lines makes no equal lines at its ends. So
the original texts are treated once more in the same way, with every run of ``passage_words`` words
as a unit. Those runs are as many as the corpus has words, so one is hashed only if its anchor
occurs again near a word that is still there. The anchor is its least shingle hash, after Schleimer
et al., "Winnowing", 2003. Equal runs have equal anchors, so none is missed.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shoplake.llm.arrays import iter_utf8, lengths_to_offsets, parent_indices
from shoplake.llm.corpus import (
    document_key,
    unique_column_name,
    text_or_empty,
    with_text,
)
from shoplake.llm.spans import replace_spans
from shoplake.operators.skew import hot_key_test, join_on_key
from shoplake.sources.scratch import materialize_lookup, materialize, stored_result

# A unit together with the line breaks that end it.
LINE = re.compile(r"[^\n]+\n?")
PARAGRAPH = re.compile(r"(?m)(?:^[^\S\n]*+\S[^\n]*\n?)+(?:[^\S\n]*+\n)*")

_WORD = re.compile(r"\S+")
_HASHED = {"digest": pa.binary(), "start": pa.int64(), "end": pa.int64()}
_WORDS = {"first_word": pa.int32(), "stop_word": pa.int32(), "text_words": pa.int32()}
_SHORT = pa.struct({"normal": pa.string(), "before": pa.int64(), "after": pa.int64()})
_UNITS = pa.list_(
    pa.struct({**_HASHED, **_WORDS, "anchors": pa.list_(pa.int64()), "short": _SHORT})
)
_PASSAGES = pa.list_(pa.struct({**_HASHED, "anchor": pa.int64(), "block": pa.int32()}))
_REMOVED = ["start", "end", "first_doc_id", "first_start"]

# Rows take several times as much room in a sort as in Parquet, so a split's rows get several tasks.
_SORTS_PER_SPLIT = 4


def _normalize_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


@dataclass(frozen=True)
class TextSegmenter:
    """How texts are divided. Compatibility forms, case and white space make no difference.

    Every unit with a word counts, but one of under ``min_characters`` may repeat by chance. Such a
    repeat stays only if the corpus has the unit under ``min_occurrences`` times, it borders no
    removed span, and together with the repeats next to it is still short and not the whole text.
    """

    pattern: re.Pattern = LINE
    min_characters: int = 32
    passage_words: int = 50
    min_occurrences: int = 5

    def hashed(self, text: str) -> Iterator[tuple]:
        """Each unit's digest, span, word offsets and anchors.

        A short one also has its normal form, the end of the word before and the start of the next.
        """
        units, word_offsets, hashes = self._words(text)
        places, anchors = self._anchors(hashes)
        bounds = pairwise(places.searchsorted(word_offsets).tolist())
        extents = pairwise(word_offsets.tolist())
        before = 0
        for unit, words, (first, stop) in zip(units, extents, bounds, strict=True):
            if not (normal := " ".join(_normalize_text(unit[0]).split())):
                continue
            digest = xxhash.xxh3_128_digest(normal.encode())
            short = None
            if len(normal) < self.min_characters:
                following = _WORD.search(text, unit.end())
                short = normal, before, following.start() if following else len(text)
            own_anchors = _cap_anchor_occurrences(anchors[first:stop])
            yield digest, *unit.span(), *words, len(hashes), own_anchors, short
            before = unit.start() + len(unit[0].rstrip())

    def passages(
        self, text: str, shared: list[int], removed: list[int]
    ) -> Iterator[tuple]:
        """Digest, span, anchor and block of the runs with a ``shared`` anchor.

        A text is cut into blocks of a run's length, so all runs that start in one block overlap.

        A run inside one ``removed`` unit is left out, as the unit's first occurrence has it too.
        One that lies in several has no word left to remove, but may be the first of its kind, so
        it is given with a null end.

        Runs that must share a fate are one row: those that overlap their own first occurrence in
        this text go with that, and a stretch of later repeats goes under the digest of its first.
        """
        units, word_offsets, hashes = self._words(text)
        size = self.passage_words
        gone = np.isin([unit.start() for unit in units], removed)
        unit_of = parent_indices(np.diff(word_offsets))
        all_gone = _rolling_extreme(np.minimum, gone[unit_of], size)
        in_one_unit = unit_of[: len(all_gone)] == unit_of[size - 1 :]
        anchors = self._shingles(hashes)[1]
        wanted = np.isin(anchors, shared) & ~(all_gone & in_one_unit)

        firsts, openings, stretches = {}, {}, []
        for place in np.flatnonzero(wanted).tolist():
            digest = xxhash.xxh3_128_digest(hashes[place : place + size].tobytes())
            first = firsts.setdefault(digest, place)
            if all_gone[place]:
                continue
            if place < first + size:
                openings.setdefault(digest, [digest, place, place])[2] = place
            elif stretches and place < stretches[-1][2] + size:
                stretches[-1][2] = place
            else:
                stretches.append([digest, place, place])
        spans = [
            word.span() for unit in units for word in _WORD.finditer(text, *unit.span())
        ]
        for digest, first, last in (*openings.values(), *stretches):
            yield digest, spans[first][0], spans[last + size - 1][1], anchors[
                first
            ], first // size
        for digest, first in firsts.items():
            if digest not in openings:
                yield digest, spans[first][0], None, anchors[first], first // size

    def _words(self, text: str) -> tuple[list[re.Match], np.ndarray, np.ndarray]:
        """The units, the offsets of their words, and a hash of each word."""
        units = list(self.pattern.finditer(text))
        words = [unit[0].split() for unit in units]
        folded = (
            _normalize_text("\n".join(filter(None, map("\n".join, words))))
            .encode()
            .splitlines()
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, folded), np.uint64, len(folded)
        )
        return units, lengths_to_offsets(list(map(len, words))), hashes.view(np.int64)

    def _shingles(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash of every shingle of half a run's words, and the least of them in every run."""
        width = (self.passage_words + 1) // 2
        sums = lengths_to_offsets(hashes)
        shingles = sums[width:] - sums[:-width]
        return shingles, _rolling_extreme(
            np.minimum, shingles, self.passage_words - width + 1
        )

    def _anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """The places and values of the shingle hashes that are the least of some run."""
        shingles, least = self._shingles(hashes)
        if not len(least):
            return least, []
        edge = np.full(len(shingles) - len(least), np.iinfo(np.int64).min)
        best_chance = _rolling_extreme(
            np.maximum, np.concatenate([edge, least, edge]), len(edge) + 1
        )
        places = np.flatnonzero(shingles == best_chance)
        return places, shingles[places].tolist()


def _rolling_extreme(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of every ``width`` consecutive values."""
    covered = 1
    while step := min(covered, width - covered):
        values = extreme(values[:-step], values[step:])
        covered = covered + step
    return values


def _cap_anchor_occurrences(anchors: list[int]) -> list[int]:
    """Twice is enough to show that an anchor repeats."""
    if len(set(anchors)) == len(anchors):
        return anchors
    return [
        anchor
        for anchor, count in Counter(anchors).items()
        for _ in range(min(count, 2))
    ]


@stored_result
def repeats(docs: DataFrame, units: TextSegmenter = TextSegmenter()) -> DataFrame:
    """Every occurrence of a unit or passage but the earliest, that of the lowest id and offset.

    Returns the document's ``key``, the ``start`` and ``end`` in it, and ``first_doc_id`` and
    ``first_start`` of the earliest occurrence. Spans that overlap are merged. Only digests are
    grouped, and a line or passage that every document has is spread over many tasks.
    """

    @F.arrow_udf(from_arrow_type(_UNITS))
    def hashed_units(texts: pa.Array) -> pa.Array:
        return _to_list_array(map(units.hashed, _decode_texts(texts)), _UNITS)

    @F.arrow_udf(from_arrow_type(_PASSAGES))
    def hashed_passages(
        texts: pa.Array, shared: pa.Array, removed: pa.Array
    ) -> pa.Array:
        found = map(
            units.passages,
            _decode_texts(texts),
            shared.to_pylist(),
            removed.to_pylist(),
        )
        return _to_list_array(found, _PASSAGES)

    texts = docs.select(document_key().alias("key"), text_or_empty())
    ranked = stored_result(_with_first_occurrence)(
        texts.select("key", F.inline(hashed_units("text")))
    )
    gone = F.col("is_repeat") & F.isnull("short")
    lines = ranked.where(gone).select("key", *_REMOVED)

    shared = _find_shared_anchors(ranked, gone, units.passage_words)
    marks = _collect_set_by_key(shared, "anchor", "shared").join(
        _collect_set_by_key(lines, "start", "removed"), "key", "left"
    )
    passages = F.inline(
        hashed_passages("text", "shared", F.coalesce("removed", F.array()))
    )
    # Many documents share some anchor, so this table grows with the corpus and is not broadcast.
    marked = texts.join(materialize(marks).hint("shuffle_hash"), "key")
    # Neighbouring runs share an anchor. Kept together, they compress well and can be thinned out.
    runs = _with_first_occurrence(marked.select("key", passages), divided_by="anchor")
    runs = _select_covering_runs(runs.where("is_repeat").dropna(subset="end"))
    short = ranked.where("is_repeat").dropna(subset="short")
    return _merge_overlapping_spans(
        _add_short_duplicates(lines.union(runs), short, units)
    )


def remove_duplicate_spans(
    docs: DataFrame, units: TextSegmenter = TextSegmenter()
) -> DataFrame:
    """All rows without their ``repeats``, and with a column ``removed``.

    ``removed`` lists ``(start, end, first_doc_id, first_start)`` in offsets of the original texts.
    A text may end up empty, and a null one stays null. Texts of one id rank by their digests. Rows
    that are equal in id and text are one document listed twice, and get the same result.
    """
    key = unique_column_name(docs, "key")
    listed = unique_column_name(docs, "removed")
    spans = F.sort_array(F.collect_set(F.struct(*_REMOVED)))
    # Many documents have some repeat, so this table grows with the corpus and is not broadcast.
    per_document = materialize(
        repeats(docs, units).groupBy("key").agg(spans).toDF(key, listed)
    )
    joined = docs.join(
        per_document.hint("shuffle_hash"), document_key() == F.col(key), "left"
    )
    cleaned = with_text(joined, replace_spans(F.col("text"), F.col(listed), ""))
    return cleaned.withColumn("removed", F.coalesce(listed, F.array())).drop(
        key, listed
    )


def _with_first_occurrence(hashed: DataFrame, divided_by: str = "digest") -> DataFrame:
    """Replace each digest by where it occurs first, and by whether this row ``is_repeat``.

    Rows are shuffled once, by ``divided_by``, which must be equal for equal digests. A window
    cannot be split, so the rows of very frequent values are joined with an aggregate instead.
    """
    hashed = materialize(hashed)
    place = F.struct("key", "start")
    first = F.col("first")
    is_hot = hot_key_test(hashed, [divided_by])
    rest = hashed if is_hot is None else hashed.where(~is_hot)
    tasks = max(1, _SORTS_PER_SPLIT * hashed.rdd.getNumPartitions())
    equals = Window.partitionBy(divided_by, "digest")
    ranked = rest.repartition(tasks, divided_by).withColumn(
        "first", F.min(place).over(equals)
    )
    if is_hot is not None:
        hot = hashed.where(is_hot)
        earliest = (
            hot.groupBy("digest")
            .agg(F.min(place).alias("first"), F.count("*").alias("occurrences"))
            .where("occurrences > 1")
            .drop("occurrences")
        )
        ranked = ranked.unionByName(join_on_key(hot, earliest, ["digest"], "left"))
    return ranked.select(
        *hashed.drop("digest").columns,
        first.key.doc_id.alias("first_doc_id"),
        first.start.alias("first_start"),
        (place != first).eqNullSafe(True).alias("is_repeat"),
    )


def _select_covering_runs(runs: DataFrame) -> DataFrame:
    """Of a block's runs with one anchor, the first and the furthest, which cover the others."""
    span = F.struct(*_REMOVED)
    ends = F.array_distinct(F.array(F.min(span), F.max_by(span, "end"))).alias("ends")
    return (
        runs.groupBy("anchor", "key", "block").agg(ends).select("key", F.inline("ends"))
    )


def _find_shared_anchors(ranked: DataFrame, gone: Column, size: int) -> DataFrame:
    """Each ``key`` and ``anchor`` of a run whose repeat may hold a word that is not ``gone`` yet.

    An anchor that recurs only deep in removed units, as in a whole copy, can remove no more words.
    """
    stretch = Window.partitionBy("key", "stretch")
    reach_start = F.greatest(F.col("first_word") - size // 2, F.lit(0))
    reach_stop = F.least(F.col("stop_word") + size - 1, "text_words")
    reaches_before = reach_start < F.min("first_word").over(stretch)
    reaches_after = reach_stop > F.max("stop_word").over(stretch)
    removed = _with_overlap_group(
        ranked.where(gone), F.col("first_word"), F.col("stop_word")
    )
    anchors = (
        removed.select(
            "key", "anchors", (reaches_before | reaches_after).alias("near_kept")
        )
        .union(ranked.where(~gone).select("key", "anchors", F.lit(True)))
        .select("key", "near_kept", F.explode("anchors").alias("anchor"))
    )

    near_kept = F.col("near_kept")
    rank = F.coalesce("key.doc_id", F.lit(np.iinfo(np.int64).max))
    after_removed = F.min(F.when(~near_kept, rank)) <= F.max(F.when(near_kept, rank))
    recurs = ((F.count_if(near_kept) > 1) | after_removed).alias("recurs")
    repeated = anchors.groupBy("anchor").agg(recurs).where("recurs").select("anchor")
    everywhere = ranked.select("key", F.explode("anchors").alias("anchor"))
    return everywhere.join(materialize_lookup(repeated), "anchor", "left_semi")


def _add_short_duplicates(
    spans: DataFrame, short: DataFrame, units: TextSegmenter
) -> DataFrame:
    """Add to the removed ``spans`` the repeats of ``short`` units that are not there by chance."""
    short = short.select("key", *_REMOVED, *_WORDS, "short.*").distinct()
    counts = short.groupBy("normal").agg((F.count("*") + 1).alias("occurrences"))
    counted = join_on_key(short, counts, ["normal"], "inner")
    frequent = F.col("occurrences") >= units.min_occurrences
    sure = spans.withColumns(
        {"before": F.col("start"), "after": F.col("end"), "sure": F.lit(True)}
    )
    found = sure.unionByName(
        counted.withColumn("sure", frequent), allowMissingColumns=True
    )

    stretch = Window.partitionBy("key", "stretch")
    long = F.sum(F.length("normal")).over(stretch) >= units.min_characters
    whole = F.sum(F.col("stop_word") - F.col("first_word")).over(stretch) == F.col(
        "text_words"
    )
    return (
        _with_overlap_group(found, F.col("before"), F.col("after"))
        .withColumn("goes", F.bool_or("sure").over(stretch) | long | whole)
        .where("goes")
        .select("key", *_REMOVED)
    )


def _with_overlap_group(rows: DataFrame, low: Column, high: Column) -> DataFrame:
    """Number each document's stretches of rows whose ranges, both bounds included, overlap."""
    in_order = Window.partitionBy("key").orderBy(low)
    reached = F.max(high).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = rows.withColumn("opens", low > reached)
    return opened.withColumn("stretch", F.count_if("opens").over(in_order)).drop(
        "opens"
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """One span for each stretch of overlapping ones, with the origin of its first and longest."""
    order = F.struct("start", -F.col("end"), "first_doc_id", "first_start")
    return (
        _with_overlap_group(spans, F.col("start"), F.col("end") - 1)
        .groupBy("key", "stretch")
        .agg(F.min(order).alias("first"), F.max("end").alias("end"))
        .select("key", "first.start", "end", "first.first_doc_id", "first.first_start")
    )


def _collect_set_by_key(rows: DataFrame, column: str, name: str) -> DataFrame:
    return rows.groupBy("key").agg(F.collect_set(column).alias(name))


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.decode(errors="replace") for text in iter_utf8(texts))


def _to_list_array(rows: Iterator[Iterator[tuple]], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays([pa.array([list(row)], kind) for row in rows])
