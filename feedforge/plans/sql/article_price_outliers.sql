SELECT file_id, row_no, nds_ds, code_art, price, median_price
FROM ds_costed JOIN (
    SELECT code_art, (prices[(len(prices) + 1) // 2] + prices[len(prices) // 2 + 1]) / 2 AS median_price
    FROM (SELECT code_art, list(price ORDER BY price) AS prices FROM ds_costed WHERE price > 0 GROUP BY code_art)
    WHERE len(prices) >= 5
) USING (code_art)
WHERE price > 0 AND (price > 4 * median_price OR price < median_price / 4)
