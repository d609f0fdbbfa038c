"""Spark medallion tables, pricing recommendations and reports for a vacation-rental marketplace."""

from stayflow.session import build_session
from stayflow.sources.inputs import Sources
from stayflow.sources.target import Target

__all__ = ["Sources", "Target", "build_session"]
