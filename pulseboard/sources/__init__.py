"""Reading source extracts, loading raw tables, versioned publishing, CSV and JDBC."""
