"""Structured Streaming jobs.

Each job takes a feed of posts and a ``LiveRun`` on which it starts its streaming queries. A companion
``(spark, data_dir)`` query function replays stored posts through the job and returns its output.
"""
