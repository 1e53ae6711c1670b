"""Structured Streaming jobs over the message bus.

Each job is a function that starts a query and returns its handle.  The same
operators as the batch plans run inside; only sources, sinks, state and
checkpoints differ.
"""
