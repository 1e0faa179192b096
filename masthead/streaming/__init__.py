"""Structured Streaming jobs and utilities for replaying recorded polls through them."""
