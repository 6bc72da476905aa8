"""Structured Streaming jobs over live logger rows and the forecast sink.

Sources are file streams.  Sinks are written in ``foreachBatch`` so that a
replayed micro-batch after a restart rewrites the same output instead of
adding to it; the checkpoint records progress.
"""
