WITH spellings AS (
    SELECT DISTINCT client_id, lower(trim(name, ' ')) AS given, lower(trim(surname, ' ')) AS family
    FROM investors
    WHERE given <> '' AND family <> ''
), links AS MATERIALIZED (
    SELECT one.client_id AS a, other.client_id AS b
    FROM spellings AS one JOIN spellings AS other USING (given)
    WHERE a <> b AND abs(length(one.family) - length(other.family)) <= 1
      -- DuckDB's levenshtein counts bytes, so the one edit is looked for code point by code point.
      AND list_bool_or([
          one.family[:i] = other.family[:i] AND (
              one.family[i + 2:] IN (other.family[i + 1:], other.family[i + 2:])
              OR one.family[i + 1:] = other.family[i + 2:])
          FOR i IN generate_series(0, length(one.family))])
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM ${linked_groups}
