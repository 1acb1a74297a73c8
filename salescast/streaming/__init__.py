"""Continuous jobs: the feed and the typed export read as streams, with exactly-once sinks."""
