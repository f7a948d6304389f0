"""DataFrame-to-DataFrame steps of the report analyses, each with a DuckDB statement of its result where one exists."""
