WITH clients AS (
    SELECT basis, worth - basis AS change,
           (basis * 1000000000)::HUGEINT AS whole, (change * 1000000000)::HUGEINT AS part,
           sign(part) * ((2000000 * abs(part) + whole) // (2 * whole)) AS ten_thousandths
    FROM ${valued_clients}
    WHERE basis > 0
)
SELECT 5 * floor(ten_thousandths / 50000)::BIGINT AS band_start, count(*) AS client_count,
       sum(basis)::VARCHAR::DOUBLE AS market_value,
       sum(change)::VARCHAR::DOUBLE AS value_change,
       sum(count(*)) OVER (ORDER BY band_start) / sum(count(*)) OVER () AS cumulative_share
FROM clients
GROUP BY band_start
