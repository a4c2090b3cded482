"""Sources and sinks: landing feed files, fixed-width layouts, report export and JDBC tables."""
