"""Structured Streaming jobs that incrementally update stored tables as records arrive.

None of the jobs uses a watermark: records can arrive months late and some timestamps are years in
the future, so any watermark would drop rows. Unbounded state is therefore kept in Parquet tables
rather than the state store. Each job resumes from ``<out_dir>/checkpoint`` with exactly-once
semantics.
"""
