"""Detect benchmark contamination in a corpus using a broadcast hash index of benchmark n-grams.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
sliding window of words is hashed and looked up, and matches are verified word for word to rule out
hash collisions. The corpus is never shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shoplake.llm.arrays import HASH_FACTOR, iter_utf8, lengths_to_offsets
from shoplake.llm.corpus import share, unique_column_name, text_or_empty, with_text
from shoplake.llm.spans import replace_spans
from shoplake.sources.scratch import materialize

WINDOW_WORDS = 10
BENCHMARK_BYTES = 16 * 1024 * 1024

_TO_WORDS = bytes(
    ord(char.lower() if char.isalnum() or not char.isascii() else b" ")
    for char in map(int.to_bytes, range(256))
)
_SLOTS_PER_WINDOW_BITS = 3
_LEAST_SLOT_BITS = 20
_ITEM_OVERHEAD_BYTES = 32
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FINDINGS = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN),
    }
)


def _window_hashes(
    words: list[bytes], max_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(size, hashes)`` for the sliding windows of each size up to ``max_size`` words."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.zeros(len(words) + 1, np.uint64)
    for size in range(1, min(max_size, len(words)) + 1):
        hashes = hashes[:-1] * HASH_FACTOR + word_hashes[size - 1 :]
        yield size, hashes


class WindowIndex:
    """Index from window hash to benchmark item and byte range in the item's normalised text."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = items["item_id"].to_pylist()
        self.texts, self.sizes = [], set()
        hashes = [np.empty(0, np.uint64)]
        entries = [np.empty((0, 3), np.int32)]
        for item_idx, text in enumerate(iter_utf8(items["text"])):
            words = text.translate(_TO_WORDS).split()
            self.texts.append(b" ".join(words))
            if words:
                *_, (size, item_hashes) = _window_hashes(words, window_words)
                starts = lengths_to_offsets([len(word) + 1 for word in words])
                columns = (
                    np.full(len(item_hashes), item_idx),
                    starts[:-size],
                    starts[size:] - 1,
                )
                self.sizes.add(size)
                hashes.append(item_hashes)
                entries.append(np.stack(columns, axis=1).astype(np.int32))
        order = np.argsort(hashes := np.concatenate(hashes))
        self.hashes = hashes[order]
        self.entries = np.concatenate(entries)[order]

        bits = max(_LEAST_SLOT_BITS, len(hashes).bit_length() + _SLOTS_PER_WINDOW_BITS)
        self.shift = np.uint64(64 - bits)
        self.occupied = np.zeros(1 << bits, bool)
        self.occupied[hashes >> self.shift] = True

    def scan(self, words: list[bytes]) -> tuple[np.ndarray, set[str]]:
        """Return a mask of the words covered by an indexed window, and the matching item ids."""
        hit_mask, matched_items, match_cache = np.zeros(len(words), bool), set(), {}
        for size, hashes in _window_hashes(words, max(self.sizes, default=0)):
            for pos, entries in self._look_up(hashes) if size in self.sizes else ():
                window = b" ".join(words[pos : pos + size])
                if window not in match_cache:
                    matches = {
                        i
                        for i, a, b in entries.tolist()
                        if self.texts[i][a:b] == window
                    }
                    match_cache[window] = bool(matches)
                    matched_items |= matches
                hit_mask[pos : pos + size] |= match_cache[window]
        return hit_mask, {self.item_ids[item_idx] for item_idx in matched_items} - {
            None
        }

    def _look_up(self, hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        positions = np.flatnonzero(
            self.occupied.take((hashes >> self.shift).view(np.int64))
        )
        starts = self.hashes.searchsorted(hashes[positions], "left")
        ends = self.hashes.searchsorted(hashes[positions], "right")
        for i in np.flatnonzero(starts < ends).tolist():
            yield positions[i], self.entries[starts[i] : ends[i]]


def with_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add columns describing each text's overlap with the ``benchmark`` rows ``(item_id, text)``.

    The columns are ``n_words``, ``n_hit`` (words covered by any matching window), ``item_ids``
    (matching items, as sorted strings) and ``spans`` (start and end of each run of matched words).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Null text is treated as empty in both tables. Rows with the same item id count as one item, and
    an item with a null id still matches but is omitted from ``item_ids``. A benchmark larger than
    ``max_bytes`` is broadcast in chunks within that limit, each requiring a pass over the corpus.
    """
    scanned_df, col_name = _scan_documents(docs, benchmark, **options)
    return scanned_df.withColumns(
        {f.name: F.col(col_name)[f.name] for f in _FINDINGS}
    ).drop(col_name)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows where ``with_contamination`` finds a match, leaving the rest unchanged."""
    scanned_df, col_name = _scan_documents(docs, benchmark, **options)
    return scanned_df.where(F.col(col_name).n_hit == 0).drop(col_name)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the spans found by ``with_contamination`` from each text, keeping all rows."""
    scanned_df, col_name = _scan_documents(docs, benchmark, **options)
    return with_text(
        scanned_df, replace_spans(F.col("text"), F.col(col_name).spans, "")
    ).drop(col_name)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_bytes: int = BENCHMARK_BYTES,
) -> tuple[DataFrame, str]:
    """Add a struct column of contamination findings and return the DataFrame and column name."""
    col_name = unique_column_name(docs, "findings")
    docs = docs.withColumn(col_name, F.lit(None).cast(from_arrow_type(_FINDINGS)))
    for chunk_idx, chunk_df in enumerate(_parts(benchmark, max_bytes)):
        docs = materialize(docs) if chunk_idx else docs
        index_bc = share(
            docs.sparkSession, WindowIndex(chunk_df.toArrow(), window_words)
        )
        docs = docs.withColumn(
            col_name, _contamination_column(index_bc, F.col(col_name))
        )
    return docs, col_name


def _parts(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the benchmark into chunks for broadcasting.

    The chunk count doubles until each chunk fits in ``max_bytes`` or contains a single row.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    size_bytes = F.sum(
        F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    too_large = ((size_bytes > max_bytes) & (F.count("*") > 1)).alias("too_large")
    n_chunks = 1
    while True:
        chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks)).alias("part")
        if items_df.groupBy(chunk_id).agg(too_large).where("too_large").isEmpty():
            return [items_df.where(chunk_id == i) for i in range(n_chunks)]
        n_chunks *= 2


def _contamination_column(index_bc: Broadcast, previous_col: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_FINDINGS))
    def detect_contamination(texts: pa.Array, previous: pa.Array) -> pa.Array:
        pairs = zip(iter_utf8(texts), previous.to_pylist(), strict=True)
        return pa.array(
            [_find_contamination(index_bc.value, *pair) for pair in pairs], _FINDINGS
        )

    return detect_contamination(text_or_empty(), previous_col)


def _find_contamination(index: WindowIndex, text: bytes, previous: dict | None) -> dict:
    """Scan a text against one benchmark chunk and merge in the ``previous`` chunks' findings."""
    normalised = text.translate(_TO_WORDS)
    hit_mask, item_ids = index.scan(normalised.split())
    previous = previous or {
        "n_words": len(hit_mask),
        "n_hit": 0,
        "item_ids": [],
        "spans": [],
    }
    if not hit_mask.any():
        return previous

    # Drop UTF-8 continuation bytes so that offsets are in code points.
    data = np.frombuffer(normalised, np.uint8)
    starts, ends = _find_true_runs(data[data & 0xC0 != 0x80] != ord(" "))
    for span in previous["spans"]:
        hit_mask[slice(*starts.searchsorted([span["start"], span["end"]]))] = True
    return {
        "n_words": len(hit_mask),
        "n_hit": hit_mask.sum(),
        "item_ids": sorted(item_ids.union(previous["item_ids"])),
        "spans": [
            {"start": starts[first], "end": ends[stop - 1]}
            for first, stop in _find_true_runs(hit_mask).T
        ],
    }


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and exclusive end indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
