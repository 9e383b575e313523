"""Incremental table maintenance: upserts, history tracking, merges and late-arriving matches."""
