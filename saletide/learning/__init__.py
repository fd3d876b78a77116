"""Boosted regression trees trained for many groups at once: one model per game, or a few shared models."""
