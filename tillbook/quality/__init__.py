"""Data quality audits of feed files, staging and marts that detect invalid records and reporting errors."""
