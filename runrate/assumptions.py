"""Business assumptions used to compute the metrics."""

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Assumptions:
    """Reporting date, margin and thresholds shared by all reports in a run.

    Attributes:
        as_of: Reports run through the month of this date, which is evaluated at month end.
        gross_margin: Fraction of revenue left after the cost of service.
        fallback_lifetime_months: Customer lifetime assumed for months with zero churn.
        monthly_discount: Monthly discount factor applied to future margin.
        healthy_nrr: Net revenue retention above this threshold is considered healthy.
        healthy_payback_months: Longest payback period considered healthy.
    """

    as_of: date = field(default_factory=date.today)
    gross_margin: float = 0.8
    fallback_lifetime_months: int = 60
    monthly_discount: float = 0.99
    healthy_nrr: float = 1.0
    healthy_payback_months: float = 8.0

    def __post_init__(self) -> None:
        if not 0 <= self.gross_margin <= 1:
            raise ValueError(
                f"gross_margin must be between 0 and 1, not {self.gross_margin}"
            )
        if not 0 <= self.monthly_discount < 1:
            raise ValueError(
                f"monthly_discount must be in [0, 1), not {self.monthly_discount}"
            )

    @property
    def exact_margin(self) -> Decimal:
        """The gross margin as a ``Decimal``, for exact monetary arithmetic."""
        return Decimal(str(self.gross_margin))
