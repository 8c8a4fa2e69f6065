"""DataFrame-to-DataFrame operators; they take column names and work on any table."""
