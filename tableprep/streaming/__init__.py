"""Structured Streaming jobs: the same operators as the batch queries, run
continuously over files as they land, with checkpoints for restart.

Sinks are exactly-once: either Spark's file sink (its commit log lists the
files of every committed batch, so a replayed batch never doubles rows) or a
keyed change log written per batch id, which a replay overwrites.
"""
