"""Structured Streaming jobs.

Each job has two entry points. ``start_...`` takes any streaming DataFrame and returns the running query.
``stream_...`` replays the archived input through it and returns the final result. Checkpoints are stored in the
job's output folder, so restarting a job with the same folder resumes where it stopped.
"""
