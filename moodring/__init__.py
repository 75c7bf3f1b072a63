"""Lexicon-based sentiment analytics for short social posts, in batch and streaming."""

__version__ = "0.1.0"
