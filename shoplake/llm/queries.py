"""Queries that run each corpus operator on a full table in a data directory with production settings.

Large array outputs, such as token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import language, packing, quality, secret_scan, token_store
from shoplake.llm.corpus import in_fold, text_or_empty
from shoplake.llm.decontamination import with_contamination
from shoplake.llm.embedding_dedup import near_duplicate_vectors
from shoplake.llm.repeated_lines import remove_duplicate_spans
from shoplake.llm.sharding import assign_shards
from shoplake.llm.simhash import near_duplicate_groups
from shoplake.llm.tokens import Encoder, get_tokenizer_path
from shoplake.sources.scratch import new_scratch_folder
from shoplake.sources.tables import get_table_folder

NUM_SHARDS = 24


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(get_table_folder(spark, data_dir, table).path)


def get_packing_encoder() -> Encoder:
    """Return the encoder (vocabulary and end token id) used for training sequences."""
    return Encoder(get_tokenizer_path("byte_bpe_50k.json"), end_id=0)


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings connected by cosine similarity >= 0.9 and keep one per cluster."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def metadata_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents by language, source and length into 24 shards of similar byte size."""
    dimensions = ["lang", "source", F.log1p(F.length(text_or_empty()))]
    return assign_shards(read(spark, data_dir), dimensions, shards=NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a third of the labels held out, then score every document."""
    docs = read(spark, data_dir)
    held_out = in_fold(3, 1)
    model = quality.train(docs, read(spark, data_dir, "labels").filter(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = quality.with_quality_score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences, splitting only oversized documents."""
    docs = read(spark, data_dir)
    chunks = packing.chunk_documents(docs, get_packing_encoder())
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_chunks(checksummed, packing.compute_num_pools(docs))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to grammar-compressed files, and read them back."""
    store = new_scratch_folder(spark, "tokens")
    encoder = Encoder(get_tokenizer_path("word_bpe_49k.json"), 1)
    token_store.write_tokens(read(spark, data_dir), store, encoder)
    decoded = token_store.read_documents(store)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report credential spans per document, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.concat_ws(",", entries)

    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return secret_scan.with_secrets(
        read(spark, data_dir), secret_scan.REPORT_RULES
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (3-word shingles) have Hamming distance <= 2."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return near_duplicate_groups(read(spark, data_dir)).select(
        "doc_id", fingerprint_hex, "component_id"
    )


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across the corpus, keeping first occurrences, and list removed spans."""
    lengths = F.transform("removed", lambda span: span.end - span.start)
    return remove_duplicate_spans(read(spark, data_dir)).select(
        "doc_id",
        "text",
        F.size("removed").cast("long").alias("n_removed"),
        F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "removed_chars"
        ),
        "removed",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    return with_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document and span languages, holding out a quarter of the documents from training."""
    docs = read(spark, data_dir)
    held_out = in_fold(4, 2)
    labelled = language.with_language(docs, language.train(docs.filter(~held_out)))
    return labelled.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )
