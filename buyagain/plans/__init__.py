"""End-to-end plans: clean orders, feature tables, ingestion and the scoring job."""
