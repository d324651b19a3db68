"""Structured Streaming versions of the incremental jobs.

Every job reads its landed table as a file stream and keeps its state in the
checkpoint folder, so a restart continues where the last committed
micro-batch ended.  Sinks are either Spark's file sink (exactly once through
its commit log) or a keyed table merged per micro-batch and committed as a
new version, which makes replaying a micro-batch harmless.
"""
