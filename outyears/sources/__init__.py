"""Readers for tables and raw files, and writers for fact tables and exports."""
