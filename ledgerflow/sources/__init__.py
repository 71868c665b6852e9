"""Sources and sinks: landed feeds, bronze history and stored tables."""
