-- City cells as typed rows: trimmed whole-number id, text untouched.
SELECT
  CASE WHEN regexp_full_match(regexp_replace(id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(id, '^\s+|\s+$', '', 'g') AS BIGINT) END AS id,
  name,
  state
FROM city_file
