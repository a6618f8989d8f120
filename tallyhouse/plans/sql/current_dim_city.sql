-- One row per city id whose rows are all valid and identical.
WITH parsed AS (
  SELECT
    CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id,
    name, state
  FROM city_file
), judged AS (
  SELECT id, name, state,
         (name IS NOT NULL AND state IS NOT NULL AND length(state) <= 2 AND length(name) <= 255) AS valid
  FROM parsed WHERE id IS NOT NULL
)
SELECT id, any_value(name) AS name, any_value(state) AS state
FROM judged
GROUP BY id
HAVING bool_and(valid) AND count(DISTINCT (name, state)) = 1
