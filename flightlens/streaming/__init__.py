"""Structured Streaming jobs: landed flights into the clean table, the carrier
delay view kept current as flights land, and request scoring as requests arrive.

Every job checkpoints its progress, so a stopped job restarts from where it
left off, and every batch writes in a way that a replayed batch leaves the
same result.
"""
