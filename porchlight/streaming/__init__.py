"""Structured Streaming jobs over order and review exports.

Every job keeps its progress in a checkpoint folder and writes its results
through all-or-nothing, batch-numbered table writes, so stopping and
restarting at any point neither loses nor doubles data.
"""
