"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh".split(),
    "de": "sch ein ung keit ch ver ge zu ü ß ä pf tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ы я".split(),
    "uk": "ст на ні ви ї є ть що ко ґа ів".split(),
}

# Output and temporary column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    "key _key _KEY_ start end size shard slot row digest score spans removed _removed fingerprint "
    "component_id block _block _admitted secrets _secrets _text _findings n_hit item_ids lang_pred "
    "_language _ticket _group target quality ids length piece offset origin a.b"
).split()


def generate_text(seed, num_words=60, lang="en"):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "one"),
    (5, "Two WORDS"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (6, generate_text("same id, other text")),
    (7, generate_text(6)),
    (None, generate_text("no id")),
    (None, generate_text(6)),
    (None, None),
    (
        -9,
        "\ufeffÉcole\u00a0İ ΣΑΣ e\u0301 😀😀 漢字かな \x00 it's  <|endoftext|>\n\n 12,5  ",
    ),
    (2**62, "12345 !!! ..."),
    (10, "\n".join(generate_text(line, 12) for line in range(9_000))),
]


def documents(spark, rows, partitions=3):
    """Build a corpus from tuples of ``doc_id``, ``text`` and, optionally, ``lang`` and ``source``."""
    padded_rows = [
        (*row, None, None)[:4] + (None if row[1] is None else len(row[1]),)
        for row in rows
    ]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, row, strict=True)) for row in padded_rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(partitions)


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def bag(rows, *columns):
    """Return the rows of a list or DataFrame as a multiset for order-independent comparison."""
    rows = rows.select(*columns or "*").collect() if hasattr(rows, "collect") else rows
    return Counter(map(tuple, rows))


def id_order(doc_id):
    return doc_id is None, doc_id or 0


def find_connected_components(num_nodes, edges):
    """Return the connected component of each node as a set of node indices."""
    components = [{index} for index in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return components
