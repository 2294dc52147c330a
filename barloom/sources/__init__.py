"""Input tables and their related jobs: the feed log, stored history and CSV files."""
