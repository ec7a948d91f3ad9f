"""Police incidents: enrichment, validation, reporting and category prediction."""
