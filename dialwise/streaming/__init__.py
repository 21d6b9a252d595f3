"""Structured Streaming jobs over the dialler's landing folders."""
