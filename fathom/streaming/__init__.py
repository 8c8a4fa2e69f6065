"""Structured Streaming forms of the request, set-log and ledger jobs."""
