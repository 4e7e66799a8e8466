"""Data sources and sinks: data folders, stores, topics and scratch space."""
