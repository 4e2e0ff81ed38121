-- include: _four_results
SELECT result, stock_symbol, list(label ORDER BY label) AS labels, list(value ORDER BY label) AS "values"
FROM stacked GROUP BY result, stock_symbol
