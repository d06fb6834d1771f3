"""Streaming jobs that incrementally update features and scores as files arrive.

The streams apply the same feature definitions as the batch jobs. They use no watermark, because
late-arriving rows must never be dropped.
"""
