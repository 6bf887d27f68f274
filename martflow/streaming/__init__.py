"""Structured Streaming jobs: sensor decoding, routing and publishing, and file inbox ingestion."""
