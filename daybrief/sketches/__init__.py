"""Sketches and samples that trade a small, known error for much cheaper queries."""
