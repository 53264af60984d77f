"""Spark jobs for a budget ledger that is republished every year."""

from outyears.settings import Edition, ExportOptions

__all__ = ["Edition", "ExportOptions"]
