"""Data sources and sinks: folders, tables, feed fetchers and LLM providers."""
