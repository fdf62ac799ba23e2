"""Expose the standard results as live catalog views and run analysts' SQL files against them.

A view created from a DataFrame keeps the file listing its tables had at creation time. These views
are therefore defined in SQL, which Spark resolves on every query. They use the same step- and
run-based logic as the operators, and the tests verify that both produce the same results.
"""

import logging
import re
from collections.abc import Mapping
from importlib import resources

from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from runrate.assumptions import Assumptions
from runrate.model import RevenueModel
from runrate.operators import skew
from runrate.sources import catalog, files
from runrate.sources.schemas import REVENUE_TABLES
from runrate.sources.scratch import checkpoint
from runrate.sources.tables import CATALOG_PREFIX, Sources, catalog_name, table_path

log = logging.getLogger(__name__)

# Listed in dependency order. The first five and ``monthly_summary`` are intermediate views.
VIEWS = (
    "subscription_spans",
    "account_steps",
    "company_revenue",
    "segment_revenue",
    "channel_revenue",
    "assumptions",
    "date_spine",
    "mrr_extension",
    "mrr",
    "arr",
    "active_customers",
    "mrr_change",
    "arr_change",
    "arr_revenue_bridge",
    "monthly_summary",
    "nrr_grr",
    "cac_ltv",
    "kpi",
    "retention_cohorts",
    "segment_kpi",
    "channel_kpi",
)

# View name -> (shared SQL template, template parameters). Other views have their own SQL file.
_SHARED_DEFINITIONS = {
    "company_revenue": ("revenue_by_label", {"label": "CAST(NULL AS STRING)"}),
    "segment_revenue": ("revenue_by_label", {"label": "segment"}),
    "channel_revenue": ("revenue_by_label", {"label": "acquisition_channel"}),
    "segment_kpi": (
        "kpi_by_label",
        {"label": "segment", "prefix": "segment", "revenue": "segment_revenue"},
    ),
    "channel_kpi": (
        "kpi_by_label",
        {"label": "acquisition_channel", "prefix": "ch", "revenue": "channel_revenue"},
    ),
}

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])+", re.DOTALL)


class SqlFileError(RuntimeError):
    """Raised when a statement in a user-supplied SQL file fails."""


def register_folder(spark: SparkSession, folder: str, schema: str) -> None:
    """Register the raw tables in ``folder`` in an existing schema without copying their data."""
    for table in REVENUE_TABLES:
        path = files.qualify_path(spark, table_path(folder, table))
        external_table = catalog.StagedTable(path, spark.read.parquet(path).schema)
        catalog.register_table(spark, f"{schema}.{table}", external_table)


def install_views(
    spark: SparkSession,
    raw_schema: str,
    schema: str,
    assumptions: Assumptions | None = None,
    follow_clock: bool = False,
) -> None:
    """Create or replace the views in ``schema`` over the raw tables in ``raw_schema``.

    With ``follow_clock``, the views use the date at query time instead of a fixed as-of date.
    """
    assumptions = assumptions or Assumptions()
    RevenueModel(Sources.at(spark, CATALOG_PREFIX + raw_schema)).check_sources()
    params = {
        "schema": catalog.quote_identifier(schema),
        "as_of": "current_date()" if follow_clock else f"DATE '{assumptions.as_of}'",
        "gross_margin": f"{float(assumptions.gross_margin)}D",
        "fallback_months": int(assumptions.fallback_lifetime_months),
        "hot_key_rows": skew.get_hot_key_threshold(spark),
        "most_hot_keys": skew.NUM_SKETCHES * skew.HOT_KEYS_PER_SKETCH,
    }
    for table in REVENUE_TABLES:
        params[table] = catalog.quote_identifier(catalog_name(spark, raw_schema, table))
    catalog.create_schema(spark, schema)
    template_dir = resources.files(__package__) / "view_definitions"
    for view in VIEWS:
        template_name, view_params = _SHARED_DEFINITIONS.get(view, (view, {}))
        query = (
            (template_dir / f"{template_name}.sql")
            .read_text()
            .format(**params, **view_params)
        )
        spark.sql(f"CREATE OR REPLACE VIEW {params['schema']}.{view} AS\n{query}")


def split_statements(script: str) -> list[str]:
    """Split a SQL script into statements on semicolons outside quotes and comments."""
    matches = _STATEMENT.findall(script)
    return [
        text.strip()
        for text in matches
        if re.sub(_COMMENT, "", text, flags=re.DOTALL).strip()
    ]


def read_sql_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the contents of each ``.sql`` file in ``folder``, keyed by file name."""
    names = [
        name
        for name in files.list_names(spark, folder)
        if name.lower().endswith(".sql")
    ]
    if not names:
        raise FileNotFoundError(f"there is no .sql file in {folder}")
    return {name: files.read_text(spark, f"{folder}/{name}") for name in names}


def run_sql_files(
    spark: SparkSession, scripts: Mapping[str, str], schema: str
) -> DataFrame | None:
    """Run SQL files in file name order, with ``schema`` as the current schema.

    Returns the result of the last statement that produces columns. Earlier queries are executed
    to surface errors, but their results are discarded.

    Raises:
        SqlFileError: For the first file that fails. Later files are not run.
    """
    statements = [
        (name, text)
        for name in sorted(scripts)
        for text in split_statements(scripts[name])
    ]
    query_indices = [
        index for index, (_, text) in enumerate(statements) if _is_query(spark, text)
    ]
    result = None
    previous_schema = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(schema)
    try:
        for index, (name, text) in enumerate(statements):
            result = (
                _run_statement(
                    spark, name, text, keep=index >= max(query_indices, default=0)
                )
                or result
            )
    finally:
        spark.catalog.setCurrentDatabase(previous_schema)
    return result


def _is_query(spark: SparkSession, statement: str) -> bool:
    try:
        spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
    except ParseException:
        return False
    return True


def _run_statement(
    spark: SparkSession, file_name: str, statement: str, keep: bool
) -> DataFrame | None:
    """Run a statement eagerly so that errors in lazy queries are attributed to the right file."""
    log.info("running a statement of %s", file_name)
    try:
        df = spark.sql(statement)
        if df.columns and keep:
            return checkpoint(df)
        if df.columns:
            df.write.format("noop").mode("append").save()
    except Exception as error:
        raise SqlFileError(f"{file_name} failed: {error}") from error
    return None
