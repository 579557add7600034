"""Structured Streaming jobs that incrementally update each study's summary.

Each job takes a streaming DataFrame and a dedicated folder, processes all available data, and returns the
current summary. Call it again with the same folder to process new data or to resume after an interruption.
"""
