"""Sources and sinks: files, feeds and relational databases."""
