"""Sources: declared source tables, delimited files, small lookups, calendars and JDBC."""
