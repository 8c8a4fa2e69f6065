"""Table-level jobs: each reads its tables from a data folder and returns a DataFrame."""
