"""Starloom builds and maintains star schemas from batch files with PySpark."""

from starloom.model import Dimension, Fact, Feed, HistoryDimension
from starloom.sources.lake import Lake

__all__ = ["Dimension", "Fact", "Feed", "HistoryDimension", "Lake"]
