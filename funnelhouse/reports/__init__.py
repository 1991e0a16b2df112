"""Sales reports built from the typed tables and the history in the change export."""
