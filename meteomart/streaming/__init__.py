"""Structured Streaming ingest of landed payloads."""

from meteomart.streaming.ingest import ingest_stream

__all__ = ["ingest_stream"]
