"""Column expressions: dates, wall-clock arithmetic, measures, number formats and field parsing."""
