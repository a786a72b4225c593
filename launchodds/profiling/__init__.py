"""Exploratory profiles of the engineered features."""
