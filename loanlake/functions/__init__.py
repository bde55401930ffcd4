"""Column expressions for paths, dates, column names, numbers, report formatting and measures."""
