"""Reading and writing: stored tables, CSV results, JSON records, bar stores."""
