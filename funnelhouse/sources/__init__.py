"""Data sources and sinks: input folders, landed pages, the change export and the warehouse."""
