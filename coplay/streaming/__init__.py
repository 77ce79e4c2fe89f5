"""Structured Streaming jobs that update tables between daily runs.

Uploads arrive up to a month late and device clocks can be years ahead, so no watermark is safe:
late rows are always processed. Results are independent of arrival order and batch boundaries.
"""
