"""Structured Streaming jobs. They reuse the parse and aggregate expressions of the batch jobs.

Conventions shared by every event-time job:
  * event time is ``timestamp``; the watermark delay (3 hours by default) bounds all state;
  * a row whose ``app`` is null is a heartbeat: it advances event time and is never counted, so a
    replay can close its last windows by appending one heartbeat after the data;
  * sinks are written per micro-batch under ``batch_id=N`` folders (overwritten on retry), so a
    restart from the checkpoint neither loses nor repeats output.
"""
