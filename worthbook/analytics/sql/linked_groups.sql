-- The lowest id that each client reaches over the enclosing statement's two-way links(a, b).
WITH RECURSIVE reached(client_id, lowest) AS (
    SELECT a, a FROM links GROUP BY a HAVING a <= min(b)
    UNION
    SELECT b, lowest FROM reached JOIN links ON a = client_id AND b > lowest
)
SELECT client_id, min(lowest) AS group_id FROM reached GROUP BY client_id
