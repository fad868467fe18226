"""Build the cleaned catalogue from raw records, along with its audit, history and auxiliary tables."""
