"""Structured Streaming versions of the silver and gold tables.

None of the queries sets a watermark. Late-arriving rows are always processed, so results do not
depend on micro-batch boundaries.
"""
