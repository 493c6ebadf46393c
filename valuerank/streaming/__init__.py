"""Structured Streaming jobs that incrementally maintain tables from feeds.

Each ``start_*`` function starts a streaming query that maintains its own store. The corresponding
``stream_*(spark, data_dir)`` function runs that query over the available feed data and returns the resulting table.
"""
