"""Structured Streaming jobs over product crawl files as they arrive.

Each job reads the crawl folder as a file stream with the declared raw
layout and commits its output per micro-batch in a way that a replayed
batch rewrites the same output: the checkpoint records which files belong
to which batch, so every file is applied exactly once across restarts.
"""
