"""Jobs that write: landing the archive, loading the warehouse, building reports."""
