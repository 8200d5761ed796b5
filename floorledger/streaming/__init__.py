"""Structured Streaming versions of the jobs. None uses a watermark, because corrections must apply however late."""
