"""Rate the environmental impact of cosmetic products from their ingredient lists using Spark."""

from inciscope.session import build_session
from inciscope.sources.snapshot import Snapshot
from inciscope.sources.warehouse import Warehouse

__all__ = ["Snapshot", "Warehouse", "build_session"]
