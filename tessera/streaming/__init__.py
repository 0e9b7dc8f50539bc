"""Structured Streaming jobs: incremental postings, counts, lookups and vector assignment."""
