"""SQL statements of what the jobs return, for checking them in another engine."""
