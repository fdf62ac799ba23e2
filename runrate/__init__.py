"""Subscription revenue analytics on Apache Spark."""

from runrate.assumptions import Assumptions
from runrate.model import RevenueModel
from runrate.sources.tables import Sources

__all__ = ["Assumptions", "RevenueModel", "Sources"]
