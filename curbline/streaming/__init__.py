"""Live tables built from incoming trip records with Structured Streaming.

Each ``start_*`` function takes a stream and a directory in which it stores its checkpoint and
output. When restarted on the same directory, it resumes from the checkpoint. Writes are idempotent:
a replayed batch overwrites its earlier output, so no record is lost or double-counted. Results do
not depend on micro-batch boundaries or file arrival order.

Corrections can arrive weeks after a trip and must all be applied. The streams therefore use no
watermark by default, since it would silently drop late data.
"""
