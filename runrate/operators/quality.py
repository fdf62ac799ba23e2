"""Data quality checks for raw rows, labels and files that would silently distort revenue metrics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    to_date,
    transform,
    when,
)

from runrate.functions.movements import GAIN_TYPES, LOSS_TYPES
from runrate.functions.names import normalize_alphanumeric
from runrate.operators.accounts import filter_with_customer_id
from runrate.operators.skew import lookup_join
from runrate.operators.workbook_tables import WorkbookTables
from runrate.sources.schemas import REVENUE_TABLES
from runrate.sources.scratch import materialize
from runrate.sources.sizing import materialize_unless_small
from runrate.sources.workbooks import content_digest

LABEL_COLUMNS = {
    "customers": ["segment", "acquisition_channel"],
    "subscriptions": ["plan"],
    "mrr_events": ["event_type"],
}

# Shorter labels often differ by one letter on purpose, and longer ones are pasted, not typed.
TYPO_LENGTH_RANGE = (5, 64)

_LABEL_GROUP_KEYS = ("table_name", "column_name", "letters")


def get_validation_rules(table: str) -> dict[str, Column]:
    """Return a mapping from rule name to the condition that marks a row of ``table`` invalid."""
    id_column, date_column, amount_column = REVENUE_TABLES[table]
    rules = {
        "null_id": isnull(id_column),
        "repeated_id": col("_repeated"),
        "null_date": isnull(date_column),
        "null_amount": isnull(amount_column),
    }
    if table != "customers":
        rules["unknown_customer"] = isnull("customer_id") | col("_unlisted")
    if table == "subscriptions":
        rules["ends_before_start"] = col("end_date") < to_date("start_date")
    if table == "mrr_events":
        event_type = col("event_type")
        delta = col("delta_mrr")
        is_gain = event_type.isin(*GAIN_TYPES)
        is_loss = event_type.isin(*LOSS_TYPES)
        rules["unknown_type"] = event_type.isNull() | ~(is_gain | is_loss)
        rules["wrong_sign"] = (is_gain & (delta < 0)) | (is_loss & (delta > 0))
    return rules


def _customer_ids(df: DataFrame) -> DataFrame:
    return filter_with_customer_id(df).select("customer_id").distinct()


def find_invalid_rows(df: DataFrame, table: str, customers: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that fail validation, with the rule names in ``broken_rules``."""
    id_column = REVENUE_TABLES[table][0]
    duplicate_ids = (
        df.groupBy(id_column)
        .agg((count(id_column) > 1).alias("_repeated"))
        .where(col("_repeated"))
    )
    # Join back only the invalid IDs. There are usually few, which avoids shuffling the input.
    flagged = df
    if table != "customers":
        orphan_ids = _customer_ids(df).join(
            _customer_ids(customers), "customer_id", "left_anti"
        )
        orphan_flags = materialize_unless_small(orphan_ids).withColumn(
            "_unlisted", lit(True)
        )
        flagged = lookup_join(flagged, orphan_flags, ["customer_id"])
    flagged = lookup_join(
        flagged, materialize_unless_small(duplicate_ids), [id_column], keys_from=df
    )
    failed_rules = array(
        *[
            when(condition, name)
            for name, condition in get_validation_rules(table).items()
        ]
    )
    return flagged.where(greatest(*get_validation_rules(table).values())).select(
        *df.columns, array_compact(failed_rules).alias("broken_rules")
    )


def label_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find likely misspelled labels, each with its canonical ``usual_label`` and ``problem`` type.

    Labels are matched exactly everywhere else, so each variant forms a separate group, and a
    misspelled event type is excluded from MRR movements. The canonical label is a valid event
    type if one matches, otherwise the most frequent spelling. ``problem`` is one of:

    - ``format``: the label differs only in case, accents, spacing or punctuation.
    - ``typo``: a letter is missing, added, replaced or moved.
    """
    labels = materialize(
        _label_counts(tables).withColumn("letters", normalize_alphanumeric("label"))
    )
    # Labels with no alphanumeric characters must not be matched to each other.
    labels = labels.where(col("letters") != "")
    sort_key = struct(~col("is_valid"), -col("row_count"), "label", "letters")
    label_groups = materialize(
        labels.groupBy(*_LABEL_GROUP_KEYS).agg(F.min(sort_key).alias("usual"))
    )
    return (
        lookup_join(labels, _with_typos_resolved(label_groups), _LABEL_GROUP_KEYS)
        .where("label != usual.label")
        .select(
            "table_name",
            "column_name",
            "label",
            col("usual.label").alias("usual_label"),
            "row_count",
            expr("if(letters = usual.letters, 'format', 'typo') AS problem"),
        )
    )


def _label_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each label's ``row_count``. Valid event types are included even with no rows."""
    label_dfs = [
        tables[table]
        .unpivot([], columns, "column_name", "label")
        .select(lit(table).alias("table_name"), "*", lit(False).alias("is_valid"))
        for table, columns in LABEL_COLUMNS.items()
    ]
    event_types = explode(lit([*GAIN_TYPES, *LOSS_TYPES]))
    single_row_df = label_dfs[0].sparkSession.range(0, 1, numPartitions=1)
    valid_labels = single_row_df.select(
        lit("mrr_events"), lit("event_type"), event_types, lit(True)
    )
    return (
        reduce(DataFrame.union, [*label_dfs, valid_labels])
        .groupBy("table_name", "column_name", "label")
        .agg(
            count_if(~col("is_valid")).alias("row_count"),
            F.max("is_valid").alias("is_valid"),
        )
    )


def _with_typos_resolved(label_groups: DataFrame) -> DataFrame:
    """Assign each label group the top-ranked ``usual`` label among its fuzzy matches.

    Two spellings share a blocking key if they match after deleting at most one letter from each.
    Only each block's top-ranked label is propagated, which avoids pairwise comparisons. Digits are
    never treated as typos.
    """
    normalized_label = col("letters")
    block_keys = ["table_name", "column_name", "block"]

    def delete_letter_at(index: Column) -> Column:
        variant = concat(
            left(normalized_label, index), substr(normalized_label, index + 2)
        )
        return when(
            ~substr(normalized_label, index + 1, lit(1)).rlike("[0-9]"), variant
        )

    deletion_variants = array_compact(
        transform(sequence(lit(0), length(normalized_label)), delete_letter_at)
    )
    block_members = label_groups.where(
        length(normalized_label).between(*TYPO_LENGTH_RANGE)
    )
    block_members = block_members.withColumn("block", explode(deletion_variants))
    best_per_block = block_members.groupBy(*block_keys).agg(
        F.min("usual").alias("usual")
    )
    candidates = lookup_join(
        block_members.drop("usual"), best_per_block, block_keys, "inner"
    ).drop("block")
    return (
        label_groups.unionByName(candidates)
        .groupBy(*_LABEL_GROUP_KEYS)
        .agg(F.min("usual").alias("usual"))
    )


def duplicate_uploads(workbooks: DataFrame) -> DataFrame:
    """Find byte-identical copies of earlier uploads, with their row counts in ``doubled_rows``.

    Only one file is parsed per duplicated content digest. ``status`` is its load status, so an
    ``unreadable`` or ``empty`` copy adds no duplicate rows.
    """
    digests = materialize(
        workbooks.select("workbook_id", "file_name", "uploaded_at", content_digest())
    )
    first_workbook_id = F.min(struct("uploaded_at", "workbook_id")).workbook_id
    originals = materialize(
        digests.groupBy("digest")
        .agg(first_workbook_id.alias("workbook_id"), count("*").alias("uploads"))
        .where("uploads > 1")
    )
    original_uploads = WorkbookTables.of(
        workbooks.join(originals, "workbook_id", "left_semi")
    ).uploads()
    load_results = original_uploads.selectExpr(
        "digest", "workbook_id AS original_id", "status", "row_count AS doubled_rows"
    )
    return (
        lookup_join(digests, materialize(load_results), ["digest"], "inner")
        .where("workbook_id != original_id")
        .drop("digest")
    )
