"""Sources and sinks: raw tables, CSV exports, zip archives and the lake."""
