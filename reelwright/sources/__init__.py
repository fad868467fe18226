"""Data sources and sinks: input tables, JSON Lines, the web service and job output tables."""
