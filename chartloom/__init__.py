"""Spark jobs that build extracts, API documents, audits and analytics from a full health-record database."""

from chartloom.session import build_session
from chartloom.sources.sinks import current_version, read_table
from chartloom.sources.snapshot import Snapshot

__all__ = ["Snapshot", "build_session", "current_version", "read_table"]
