"""Structured Streaming jobs over the live meter event feed.

The feed is a stream of meter events (``EVENT_SCHEMA``) in arrival order.
Events are resent sometimes, so every job counts an ``event_id`` once.  All
jobs keep their progress in a checkpoint folder and write through sinks that
are idempotent per micro-batch, so a stopped job resumes where it left off
without losing or doubling anything.
"""
