"""Lazy DataFrame plans for the two daily reports: series, scorecards, text, charts and outbox."""
