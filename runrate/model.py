"""Standard revenue metrics for one business, computed from its source tables."""

from collections.abc import Callable
from functools import cache, cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from runrate.assumptions import Assumptions
from runrate.operators import bridge, cohorts, dashboard, economics, retention, revenue
from runrate.sources.tables import Sources

ShareFn = Callable[[DataFrame], DataFrame]


def _lazy_shared_getter(
    share: ShareFn, build: Callable[[], DataFrame]
) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that computes ``share(build())`` on first use and memoizes it."""
    lock = Lock()
    cached = cache(lambda: share(build()))

    def get() -> DataFrame:
        with lock:
            return cached()

    return get


class RevenueModel:
    """Monthly revenue, MRR movements, retention and unit economics.

    Most results derive from a few monthly aggregates: the date spine, revenue, customer counts and
    ledger movements. Each requires a scan of the source tables. Jobs that need many results should
    pass ``share=materialize`` so that each aggregate is computed only once.

    Results are unordered DataFrames, with monetary values as exact decimals.
    """

    def __init__(
        self,
        sources: Sources,
        assumptions: Assumptions | None = None,
        share: ShareFn = lambda df: df,
    ) -> None:
        self._sources = sources
        self._assumptions = assumptions or Assumptions()
        as_of = self._assumptions.as_of
        self._spine = _lazy_shared_getter(
            share, lambda: revenue.date_spine(*self._accounts, as_of)
        )
        self._revenue = _lazy_shared_getter(
            share, lambda: revenue.calendar_mrr(*self._accounts, as_of)
        )
        self._active_revenue = _lazy_shared_getter(share, self._build_active_revenue)
        self._headcount = _lazy_shared_getter(
            share, lambda: revenue.monthly_customers(*self._accounts, as_of)
        )
        self._movements = _lazy_shared_getter(
            share, lambda: bridge.monthly_movements(self._events)
        )
        self._summary = _lazy_shared_getter(share, self._build_summary)
        self._labelled_revenue = _lazy_shared_getter(
            share,
            lambda: revenue.calendar_mrr(
                *self._accounts, as_of, revenue.CUSTOMER_DIMENSIONS
            ),
        )
        self._labelled_headcount = _lazy_shared_getter(
            share, lambda: revenue.count_customers_by_dimensions(*self._accounts, as_of)
        )

    @property
    def _accounts(self) -> tuple[DataFrame, DataFrame]:
        return self._sources.customers, self._sources.subscriptions

    @cached_property
    def _events(self) -> DataFrame:
        return self._sources.table(
            "mrr_events", "event_date", "event_type", "delta_mrr"
        )

    def _build_active_revenue(self) -> DataFrame:
        active_revenue = revenue.monthly_mrr(*self._accounts, self._assumptions.as_of)
        return active_revenue.withColumn("is_active", lit(True))

    def _revenue_per_customer(self) -> DataFrame:
        return revenue.with_arpu(self._revenue(), self._headcount())

    def _retention(self) -> DataFrame:
        return retention.with_retention(self._active_revenue(), self._movements())

    def _build_summary(self) -> DataFrame:
        retention_metrics = retention.with_retention(
            self._revenue_per_customer(), self._movements()
        )
        signups = economics.monthly_signups(self._sources.customers)
        return economics.monthly_summary(retention_metrics, signups, self._assumptions)

    def check_sources(self) -> tuple[DataFrame, ...]:
        """Eagerly open the three source tables to validate schemas and pin their file listings."""
        return *self._accounts, self._events

    def summary(self) -> DataFrame:
        """Return all company-wide metrics for every reporting month."""
        return self._summary()

    def assumptions(self) -> DataFrame:
        """Return a single row with the configured gross margin."""
        margin = lit(float(self._assumptions.gross_margin)).alias("gross_margin")
        return self._sources.customers.sparkSession.range(0, 1, numPartitions=1).select(
            margin
        )

    def date_spine(self) -> DataFrame:
        """Return one row per reporting month."""
        return self._spine()

    def mrr_extension(self, by_year: bool = False) -> DataFrame:
        """Return one row per subscription and active month.

        Set ``by_year`` when writing the result partitioned by month.
        """
        return revenue.mrr_extension(*self._accounts, self._assumptions.as_of, by_year)

    def revenue_by(self, *dimensions: str) -> DataFrame:
        """Return monthly revenue and customers by any of plan, segment and acquisition channel."""
        return revenue.revenue_by(*self._accounts, self._assumptions.as_of, dimensions)

    def mrr(self) -> DataFrame:
        """Return monthly recurring revenue at each month end."""
        return self._active_revenue().select("month_start", "mrr")

    def arr(self) -> DataFrame:
        """Return annual recurring revenue at each month end."""
        return self._active_revenue().select("month_start", "arr")

    def active_customers(self) -> DataFrame:
        """Return the distinct count of active customers at each month end."""
        active_months = self._revenue_per_customer().where(col("is_active"))
        return active_months.select("month_start", "active_customers")

    def mrr_change(self) -> DataFrame:
        """Return new, expansion, contraction and churn MRR by month."""
        return bridge.mrr_change(self._spine(), self._movements())

    def arr_change(self) -> DataFrame:
        """Return new, expansion, contraction and churn ARR by month."""
        return bridge.arr_change(self.mrr_change())

    def arr_revenue_bridge(self) -> DataFrame:
        """Return opening ARR, the four movements and closing ARR by month."""
        return bridge.arr_revenue_bridge(self._revenue(), self._movements())

    def bridge_reconciliation(self) -> DataFrame:
        """Reconcile each month's MRR change against the ledger movements."""
        return bridge.bridge_reconciliation(self._revenue(), self._movements())

    def nrr_grr(self) -> DataFrame:
        """Return gross and net revenue retention and the revenue churn rate."""
        return self._retention().select(
            "month_start",
            "beg_mrr",
            *retention.RETENTION_MOVEMENTS,
            "grr",
            "nrr",
            "churn_rate",
        )

    def cac_ltv(self) -> DataFrame:
        """Return customer acquisition cost, ARPU, lifetime value and payback period."""
        return self.summary().select(
            "month_start",
            "new_customers",
            "cac_total",
            "cac_per_customer",
            "arpu",
            "gross_margin",
            "churn_rate",
            "ltv",
            "payback_period",
        )

    def kpi(self) -> DataFrame:
        """Return the monthly summary of revenue, retention and unit economics."""
        return self.summary().select(
            "month_start",
            "arr",
            "nrr",
            "grr",
            "new_customers",
            "cac_total",
            "cac_per_customer",
            "arpu",
            "ltv",
            "payback_period",
        )

    def growth_efficiency(self) -> DataFrame:
        """Return the quick ratio and net new ARR per unit of CAC over trailing quarters."""
        signups = economics.monthly_signups(self._sources.customers)
        return economics.growth_efficiency(self.mrr_change(), signups)

    def retention_cohorts(self) -> DataFrame:
        """Return MRR by signup cohort and cohort age."""
        return cohorts.retention_cohorts(*self._accounts, self._assumptions.as_of)

    def segment_kpi(self, jointly: bool = False) -> DataFrame:
        """Return revenue, signups and acquisition cost by segment.

        If a job also needs :meth:`channel_kpi`, set ``jointly`` on both calls to reuse their joins.
        """
        return self._kpi_by("segment", prefix="segment", jointly=jointly)

    def channel_kpi(self, jointly: bool = False) -> DataFrame:
        """Return revenue, signups and acquisition cost by acquisition channel."""
        return self._kpi_by("acquisition_channel", prefix="ch", jointly=jointly)

    def _kpi_by(self, dimension: str, prefix: str, jointly: bool) -> DataFrame:
        if jointly:
            shared_aggregates = self._labelled_revenue(), self._labelled_headcount()
            totals, counts = revenue.roll_up_to_dimension(*shared_aggregates, dimension)
        else:
            inputs = *self._accounts, self._assumptions.as_of, [dimension]
            totals = revenue.calendar_mrr(*inputs)
            counts = revenue.monthly_customers(*inputs)
        grouped_revenue = revenue.with_arpu(totals, counts, [dimension])
        return economics.dimension_kpi(
            grouped_revenue, self._sources.customers, dimension, prefix
        )

    def arr_waterfall(self) -> DataFrame:
        """Return the ARR bridge reshaped for a waterfall chart."""
        return dashboard.arr_waterfall(self.arr_revenue_bridge())

    def retention_trend(self) -> DataFrame:
        """Return net and gross retention with month-over-month changes."""
        return dashboard.retention_trend(self._retention())

    def revenue_trend(self) -> DataFrame:
        """Return MRR and ARR with month-over-month growth."""
        return dashboard.revenue_trend(self._active_revenue())

    def kpi_health(self) -> DataFrame:
        """Return the executive KPI table with health flags."""
        return dashboard.kpi_health(self.summary(), self._assumptions)
