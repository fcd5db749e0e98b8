"""Data sources and sinks: input tables, the lake, directories and vendor servers."""
