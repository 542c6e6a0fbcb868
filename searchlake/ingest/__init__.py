"""File ingestion: raw exports, uploaded CSV files, type inference, typed loads and load audits."""
