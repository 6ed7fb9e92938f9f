"""Readers and writers: stored tables, landed lines, manifests, fetching and sinks."""
