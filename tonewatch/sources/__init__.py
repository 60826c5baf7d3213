"""Data sources and sinks: input tables, the message log, stored tables and the search index."""
