"""From raw documents to packed training sequences, in five stored stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages preserve the columns of ``docs`` except the last, which returns token chunks. Empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from runrate.llm.mixing import mix
from runrate.llm.near_duplicates import drop_near_duplicates
from runrate.llm.packing import tokenize_and_chunk, pack
from runrate.llm.pii import pseudonymize_column
from runrate.llm.quality import filter_by_quality
from runrate.llm.queries import MIXTURE, read_table, get_surrogate_key
from runrate.session import create_session
from runrate.sources.releases import (
    current_release,
    publish,
    published_path,
    read_published,
)
from runrate.sources.scratch import new_folder_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest doc_id per group."""
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``. Null text stays null."""
    pseudonymized_df = docs.withColumn(
        "text", pseudonymize_column("text", get_surrogate_key(spark))["text"]
    )
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents so each source, including null, has its target share of words."""
    return mix(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks into sequences."""
    packed_df = pack(tokenize_and_chunk(docs))
    checksum = crc32("token_ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("pii_surrogates", pseudonymize),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and write each result under ``target``.

    ``target`` defaults to a new directory under the shared directory. Stages already published
    there are skipped, so an interrupted run resumes. Use a different ``target`` for each dataset.
    """
    docs = read_table(spark, sf_dir, "documents")
    target = target or new_folder_path(spark, "corpus")
    for stage_name, stage in STAGES:
        stage_dir = f"{target}/{stage_name}"
        if current_release(spark, stage_dir) is None:
            with scratch_scope():
                publish(stage_dir, rows=stage(spark, docs, sf_dir))
        docs = read_published(spark, stage_dir, "rows")
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the output path."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("target", help="the folder for the result of each stage")
    args = parser.parse_args()
    spark = create_session("corpus-pipeline")
    run(spark, args.source, args.target)
    print(published_path(spark, f"{args.target}/{STAGES[-1][0]}", "rows"))


if __name__ == "__main__":
    main()
