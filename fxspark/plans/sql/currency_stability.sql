-- Per currency: count, exact mean, sample deviation and range at 6 decimals, most stable first (DuckDB).
WITH ok AS (
    SELECT res.currency_code, res.rate, CAST(CAST(res.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS units
    FROM responses res
    JOIN requests r ON res.request_id = r.id
    WHERE r.status = 'success'
), g AS (
    SELECT currency_code, COUNT(*) AS data_points, SUM(units) AS s, COUNT(rate) AS n,
           STDDEV_SAMP(CAST(rate AS DOUBLE)) AS sd, MIN(rate) AS mn, MAX(rate) AS mx
    FROM ok GROUP BY currency_code
)
SELECT currency_code, data_points,
       CASE WHEN n > 0 THEN
           CAST(CAST(sign(s) * ((2 * abs(s) + 100 * n) // (200 * n)) AS DECIMAL(38,0))
                * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(15,6))
       END AS average_rate,
       ROUND(sd, 6) AS rate_volatility,
       CAST(ROUND(mn, 6) AS DECIMAL(15,6)) AS min_rate,
       CAST(ROUND(mx, 6) AS DECIMAL(15,6)) AS max_rate
FROM g
ORDER BY rate_volatility ASC NULLS LAST, currency_code ASC NULLS LAST
