"""Whole-chain jobs that write tables: range backfills and the daily refresh."""
