"""Structured Streaming versions of the batch jobs.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``; the caller sets the checkpoint
location and trigger, for example with ``sinks.run_available_now``. Input is processed exactly once across
restarts from the same checkpoint. No watermark is set, because late rows must never be dropped.
"""
