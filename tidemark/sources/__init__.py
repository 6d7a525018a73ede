"""Sources and sinks: landing feeds, stored tables, CSV landing."""
