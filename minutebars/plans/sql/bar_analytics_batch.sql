-- include: _four_results
SELECT result, stock_symbol, label, value FROM stacked
