"""Structured Streaming jobs that read an input table as a file source.

Each job processes all available data, stops, and returns its output table. Rerun it with the same
``out_dir`` to ingest new files or resume after a failure. Lines can arrive years late and must not
be dropped, so no job sets a watermark.
"""
