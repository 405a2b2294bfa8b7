"""Structured Streaming forms of the insert-only feeds: check-ins and client logs.

Both are stateless, so they need no watermark: every row is kept however late
it arrives. Exactly-once output comes from the checkpoint plus a sink that
commits per micro-batch (the file sink's log, or batch-id-keyed overwrites).
"""
