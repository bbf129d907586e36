"""Data sources and sinks: files, warehouse tables and relational databases."""
