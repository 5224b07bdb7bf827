-- Rows whose parsed coordinates lie in the service area.
SELECT * EXCLUDE (x, y) FROM (
  SELECT *, coalesce(TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS x, coalesce(TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS y FROM bid_log
) WHERE x BETWEEN 73 AND 135 AND y BETWEEN 3 AND 54
