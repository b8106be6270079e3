"""Sources and sinks: snapshot CSVs, zip archives, landing listings, search-API
pages, JDBC tables and audited table publication."""
