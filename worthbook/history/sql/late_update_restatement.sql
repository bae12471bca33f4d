WITH made AS (
    SELECT *, make_date(2025, month, 1) AS cutoff FROM asset_updates, range(2, 8) AS months(month)
    WHERE changed_at < cutoff
), actual AS (
    SELECT DISTINCT ON (cutoff, asset_id) * FROM made ORDER BY changed_at DESC, update_id DESC
), known AS (
    SELECT DISTINCT ON (cutoff, asset_id) * FROM made WHERE received_at < cutoff
    ORDER BY changed_at DESC, update_id DESC
)
SELECT cutoff, asset_id, known.update_id AS known_update_id, actual.update_id AS true_update_id,
       CASE WHEN NOT known.removed THEN known.market_value END AS known_value,
       CASE WHEN NOT actual.removed THEN actual.market_value END AS true_value,
       actual.removed AS true_removed
FROM actual LEFT JOIN known USING (cutoff, asset_id)
WHERE known.update_id IS DISTINCT FROM actual.update_id
