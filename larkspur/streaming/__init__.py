"""Structured Streaming jobs over delivered extract lines.

The stream source is a folder of Parquet files whose rows are delivered lines
(file_name, received_at, line_no, line), read oldest file first.  Micro-batches
are written with ``foreachBatch`` into a ``TableStore``: every write of a
batch carries a fresh attempt id and a final control row commits the attempt,
so a batch replayed after a failure never doubles rows, and the streaming
checkpoint lets a restarted query resume where it stopped.
"""
