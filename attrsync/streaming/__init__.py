"""Structured Streaming implementations of the sync and its monitors.

No stream sets a watermark, so late data is never dropped. Each stream checkpoints to its own directory and
resumes from that checkpoint.
"""
