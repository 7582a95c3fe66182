"""Follow-up analyses for the reports: audience, content performance and metric changes."""
