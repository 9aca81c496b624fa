"""Supplier analytics on Spark: from raw procurement feeds to scorecards, reports and alerts."""

from tallyhouse.plans.portfolio import Portfolio
from tallyhouse.rules import Metric, Rules
from tallyhouse.session import build_session
from tallyhouse.sources.feeds import FeedFormat, Feeds

__all__ = ["FeedFormat", "Feeds", "Metric", "Portfolio", "Rules", "build_session"]
