"""Column expressions and helpers shared by the corpus operators."""

import json
import math
import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_digest() -> Column:
    """Return a 128-bit hash of the text, so that texts can be compared without shuffling them."""
    return F.unhex(F.md5(text_or_empty()))


def document_key() -> Column:
    """Return a composite key that distinguishes documents with null or duplicate ids.

    The key sorts by id, nulls last. Rows share a key only if both their id and text are equal.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"), doc_id(), text_digest().alias("digest")
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and update ``n_chars``, if present, where the text changed."""
    if "n_chars" not in docs.columns:
        return docs.withColumn("text", text)
    temp_col = unique_column_name(docs, "text")
    length = F.length(temp_col).cast(docs.schema["n_chars"].dataType)
    n_chars = F.when(F.col(temp_col) != F.col("text"), length).otherwise(
        F.col("n_chars")
    )
    updates = {"text": F.col(temp_col), "n_chars": n_chars}
    return docs.withColumn(temp_col, text).withColumns(updates).drop(temp_col)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string hashes (CRC-32) to ``fold``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_texts(
    df: DataFrame, max_texts: int, max_bytes: int, per: str | None = None
) -> DataFrame:
    """Return a deterministic sample of at most ``max_texts`` rows and ``max_bytes`` of text.

    To stratify, set ``per`` to a low-cardinality, non-null string column; the limits then apply to
    each group. Rows are sampled by a hash of all their columns, so duplicate rows count once. Texts
    larger than a quarter of ``max_bytes`` are excluded.
    """
    text_bytes = F.octet_length("text")
    sample_key = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    temp_cols = {"_group": F.col(per) if per else F.lit(""), "_ticket": sample_key}
    candidates = df.filter(text_bytes <= max_bytes // 4).withColumns(temp_cols)

    # Downsample first so that the window processes only slightly more rows than the sample needs.
    oversample_size = 1.2 * max_texts + 10 * math.sqrt(max_texts)
    fractions = (
        candidates.groupBy("_group")
        .agg(oversample_size / F.approx_count_distinct("_ticket"))
        .collect()
    )
    fraction_by_group = F.from_json(
        F.lit(json.dumps(dict(fractions))), "map<string, double>"
    )
    window = Window.partitionBy("_group").orderBy("_ticket")
    within_limits = (F.count("*").over(window) <= max_texts) & (
        F.sum(text_bytes).over(window) <= max_bytes
    )
    return (
        candidates.filter(F.col("_ticket") <= fraction_by_group[F.col("_group")])
        .dropDuplicates(["_ticket"])
        .withColumn("_fits", within_limits)
        .filter("_fits")
        .select(*df.columns)
    )


class _PickledObject:
    """Wrapper that serializes an object with cloudpickle and unpickles as the original object."""

    def __init__(self, value: object):
        self._data = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._data,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition."""
    return spark.sparkContext.broadcast(_PickledObject(value))
