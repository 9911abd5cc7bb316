"""Structured Streaming versions of the jobs, for work that shouldn't wait for the daily run.

Each stream keeps its checkpoint and tables in one folder. When restarted on that folder, it resumes without
losing or duplicating rows. With a trigger interval it keeps running; without one, it processes the available
data and stops. No stream uses a watermark, because late-arriving rows must always be counted.
"""
