WITH cells AS (
    SELECT 'investors' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM investors)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'assets', * FROM (SELECT COLUMNS(*)::VARCHAR FROM assets)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stocks', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stocks)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (regexp_full_match(cell, ' *')), 0)::BIGINT AS blank_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count
FROM information_schema.columns LEFT JOIN counted USING (table_name, column_name)
WHERE table_name IN ('investors', 'assets', 'stocks')
GROUP BY ALL
