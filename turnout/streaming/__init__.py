"""Tables updated incrementally with Structured Streaming.

Each has a class whose ``start`` runs the streaming query and whose ``read`` returns the current snapshot, and a
job taking ``(spark, data_dir)`` that processes all available data and stops. Rows may arrive months late and
must still be counted, so no stream uses a watermark, and state is stored on disk.
"""
