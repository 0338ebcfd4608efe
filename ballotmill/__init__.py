"""Spark pipelines for Thai election tallies: parse scanned forms, load a validated store and compute results."""

from ballotmill.election import Election, Selection
from ballotmill.session import build_session
from ballotmill.sources.store import Store

__all__ = ["Election", "Selection", "Store", "build_session"]
