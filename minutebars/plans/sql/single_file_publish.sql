-- include: _four_results
SELECT result || '.csv' AS file, row_number() OVER (PARTITION BY result ORDER BY stock_symbol, label) AS position,
       stock_symbol, label, value
FROM stacked
