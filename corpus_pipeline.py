"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, including any extra ones, and every stage returns an
empty result for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import language, packing
from shoplake.llm.decontamination import drop_contaminated
from shoplake.llm.queries import get_packing_encoder, read
from shoplake.llm.secret_scan import redact_secrets
from shoplake.llm.simhash import drop_near_duplicates
from shoplake.sources.scratch import (
    materialize,
    new_scratch_folder,
    delete_scratch_folder,
    temporary_steps,
)


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a language classifier trained on their own ``lang`` labels.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from
    training. If every label is null, no other rows are dropped.
    """
    return language.filter_by_language_score(docs, language.train(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. No rows are dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk documents, and assign each chunk a position in a 2,048-token sequence."""
    chunks = packing.chunk_documents(docs, get_packing_encoder()).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    packed = packing.pack_chunks(chunks, packing.compute_num_pools(docs))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage."""
    docs, previous_folder = read(spark, sf_dir), None
    for name, stage in STAGES:
        folder = new_scratch_folder(spark, name)
        with temporary_steps():
            docs = materialize(stage(spark, docs, sf_dir), folder)
        if previous_folder:
            delete_scratch_folder(previous_folder)
        previous_folder = folder
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="directory with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences, as Parquet")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    packing.assemble_sequences(run(spark, args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
