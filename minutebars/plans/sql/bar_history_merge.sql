-- include: _history
SELECT stock_symbol, "timestamp", "open", high, low, "close", volume, fetched_at FROM history
