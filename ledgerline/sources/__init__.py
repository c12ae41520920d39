"""Reading change records, extracting, landing CSV, staging typed tables, JDBC reads."""
