"""Data quality audits of the CSV export, the message topic and the incident archive."""
