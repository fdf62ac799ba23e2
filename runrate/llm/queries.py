"""Queries that run each operator on a full table with production settings, given ``(spark, location)``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    octet_length,
    size,
    zeroifnull,
)

from runrate.llm import token_counts as prefixes
from runrate.llm.chat import Template, render_per_speaker, with_token_masks
from runrate.llm.html_text import extract_main_text
from runrate.llm.language import identify_languages, train_language_model
from runrate.llm.mixing import Mixture, plan_mix
from runrate.llm.near_duplicates import cluster_near_duplicates
from runrate.llm.packing import tokenize_and_chunk, pack
from runrate.llm.pii import replace_pii
from runrate.llm.quality import assess_quality
from runrate.sources.tables import table_path

log = logging.getLogger(__name__)

TOKEN_LIMIT = 2048
MIXTURE = Mixture(weights=(5, 2, 1), scale=1.0, max_epochs=3)
# These markers are single tokens in the default vocabulary.
CHAT_TEMPLATE = Template(start="<|startoftext|>", end="<|endoftext|>")
HELD_OUT_FOLDS = 5

# Spark redacts settings with "secret" in their names from its logs.
SURROGATE_KEY_CONF = "spark.runrate.surrogateSecret"
# This key is public, so surrogates made with it can be reversed. Set a secret one for real data.
PUBLIC_SURROGATE_KEY = "runrate sample key"


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read a Parquet table from the ``location`` directory."""
    return spark.read.parquet(table_path(location, table))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, falling back to the public key with a warning."""
    if key := spark.conf.get(SURROGATE_KEY_CONF, None):
        return key
    log.warning(
        "%s is not set, so anyone can reverse these surrogates", SURROGATE_KEY_CONF
    )
    return PUBLIC_SURROGATE_KEY


def quality_rules(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality counts, rule violations and ``kept`` flag.

    ``base_failed`` flags the two basic failures: under 20 words, or over 30% in repeated passages.
    """
    assessed = assess_quality(
        read_table(spark, location, "documents").select("doc_id", "text")
    )
    base_failed = arrays_overlap(
        "broken_rules", lit(["too_short", "repeated_passages"])
    )
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    extra_cols = assessed.drop(*base_cols, "kept", "text").columns
    return assessed.select(
        *base_cols, base_failed.alias("base_failed"), "kept", *extra_cols
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_table(spark, location, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def chat_perspectives(spark: SparkSession, location: str) -> DataFrame:
    """Render each conversation once per speaker, as text and tokens with their loss masks."""
    conversations = read_table(spark, location, "conversations")
    return with_token_masks(render_per_speaker(conversations, CHAT_TEMPLATE))


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return their positions and checksums."""
    chunks = tokenize_and_chunk(read_table(spark, location, "documents"))
    return pack(chunks.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's cluster and edge count, using 5-word shingles and 0.8 similarity."""
    return cluster_near_duplicates(read_table(spark, location, "documents"))


def token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's byte and token counts and how many characters fit in 2,048 tokens."""
    return prefixes.with_prefix_tokens(read_table(spark, location, "documents")).select(
        "doc_id",
        zeroifnull(octet_length("text")).cast("long").alias("n_bytes"),
        prefixes.token_count().alias("n_tokens"),
        (prefixes.token_count() > TOKEN_LIMIT).alias("over_limit"),
        prefixes.max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2 and 1."""
    plan = plan_mix(read_table(spark, location, "documents"), MIXTURE)
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def pseudonymized_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their spans."""
    docs = replace_pii(
        read_table(spark, location, "documents"), get_surrogate_key(spark)
    )
    return docs.select(
        "doc_id", "text", size("entities").alias("n_entities"), "entities"
    )


def languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language with a model trained with one of five folds held out."""
    fold = crc32(col("doc_id").cast("string")) % HELD_OUT_FOLDS
    docs = read_table(spark, location, "documents")
    predictions = identify_languages(docs, train_language_model(docs.where(fold != 0)))
    return predictions.select(
        "doc_id", fold.eqNullSafe(0).alias("held_out"), "lang_pred", "score"
    )
