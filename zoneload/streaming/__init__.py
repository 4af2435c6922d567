"""Structured Streaming jobs that process feed deliveries as they arrive.

Each ``start_*`` function takes a stream of raw feed rows and returns a running query. By default, a query stops
once all available data is processed; pass a trigger ``interval`` such as ``"1 hour"`` to keep it running.
Restarting with the same ``out_dir`` resumes from the checkpoint with exactly-once semantics.
"""
