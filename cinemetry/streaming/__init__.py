"""Structured Streaming jobs: rating totals and catalogue upserts from arriving
ratings, and film records from arriving title pages."""
