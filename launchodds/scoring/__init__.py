"""Boosted model inference: model loading, scoring of games and form requests, and feature attribution."""
