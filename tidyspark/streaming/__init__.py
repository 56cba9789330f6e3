"""Structured Streaming forms of the admissions, social and ledger jobs."""
