"""Analyses over the store: usage, quality, motion, proximity, graphs, density, classification."""
