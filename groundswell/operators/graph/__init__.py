"""Iterative algorithms on the similarity graph."""
