-- The cache with needed missing or empty cells filled from stored replies.
WITH valid AS (
  SELECT * FROM geo_responses
  WHERE json_valid(body)
    AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.status')) IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'DOUBLE')
    AND TRY_CAST(json_extract_string(body, '$.status') AS INTEGER) <> 0
    AND json_type(json_extract(body, '$.regeocode')) = 'OBJECT'
    AND len(json_keys(json_extract(body, '$.regeocode'))) > 0
),
ac AS (
  SELECT response_id, long, lat, json_extract(body, '$.regeocode.addressComponent') AS ac FROM valid
),
arr AS (
  SELECT *, CASE WHEN json_exists(ac, '$.businessAreas') THEN json_extract(ac, '$.businessAreas')
                   ELSE json_extract(ac, '$.businessAresArray') END AS arr
  FROM ac
),
named AS (
  SELECT response_id, long, lat,
         CASE WHEN json_type(ac) <> 'OBJECT' THEN []::VARCHAR[]
            WHEN json_type(arr) <> 'ARRAY' OR arr IS NULL THEN []::VARCHAR[]
            ELSE [json_extract_string(x, '$.name') FOR x IN json_extract(arr, '$[*]')
                  IF json_type(x) = 'OBJECT' AND json_type(json_extract(x, '$.name')) = 'VARCHAR'] END AS areas
  FROM arr
),
logxy AS (SELECT sessionid, long, lat, coalesce(TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS x, coalesce(TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS y FROM bid_log),
logij AS (SELECT *, least(CAST(floor((x + 180) / 360 * 1048576) AS BIGINT), 1048575) AS gi, least(CAST(floor((y + 90) / 180 * 1048576) AS BIGINT), 1048575) AS gj FROM logxy WHERE x BETWEEN 73 AND 135 AND y BETWEEN 3 AND 54),
logcd AS (SELECT *, (((gi >> 19) & 1) << 39) | (((gj >> 19) & 1) << 38) | (((gi >> 18) & 1) << 37) | (((gj >> 18) & 1) << 36) | (((gi >> 17) & 1) << 35) | (((gj >> 17) & 1) << 34) | (((gi >> 16) & 1) << 33) | (((gj >> 16) & 1) << 32) | (((gi >> 15) & 1) << 31) | (((gj >> 15) & 1) << 30) | (((gi >> 14) & 1) << 29) | (((gj >> 14) & 1) << 28) | (((gi >> 13) & 1) << 27) | (((gj >> 13) & 1) << 26) | (((gi >> 12) & 1) << 25) | (((gj >> 12) & 1) << 24) | (((gi >> 11) & 1) << 23) | (((gj >> 11) & 1) << 22) | (((gi >> 10) & 1) << 21) | (((gj >> 10) & 1) << 20) | (((gi >> 9) & 1) << 19) | (((gj >> 9) & 1) << 18) | (((gi >> 8) & 1) << 17) | (((gj >> 8) & 1) << 16) | (((gi >> 7) & 1) << 15) | (((gj >> 7) & 1) << 14) | (((gi >> 6) & 1) << 13) | (((gj >> 6) & 1) << 12) | (((gi >> 5) & 1) << 11) | (((gj >> 5) & 1) << 10) | (((gi >> 4) & 1) << 9) | (((gj >> 4) & 1) << 8) | (((gi >> 3) & 1) << 7) | (((gj >> 3) & 1) << 6) | (((gi >> 2) & 1) << 5) | (((gj >> 2) & 1) << 4) | (((gi >> 1) & 1) << 3) | (((gj >> 1) & 1) << 2) | (((gi >> 0) & 1) << 1) | (((gj >> 0) & 1) << 0) AS code FROM logij),
logcells AS (SELECT *, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 0) & 31) + 1 AS INTEGER), 1) AS geohash FROM logcd),
repxy AS (SELECT response_id, long, lat, areas, coalesce(TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS x, coalesce(TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS y FROM named),
repij AS (SELECT *, least(CAST(floor((x + 180) / 360 * 1048576) AS BIGINT), 1048575) AS gi, least(CAST(floor((y + 90) / 180 * 1048576) AS BIGINT), 1048575) AS gj FROM repxy WHERE x BETWEEN 73 AND 135 AND y BETWEEN 3 AND 54),
repcd AS (SELECT *, (((gi >> 19) & 1) << 39) | (((gj >> 19) & 1) << 38) | (((gi >> 18) & 1) << 37) | (((gj >> 18) & 1) << 36) | (((gi >> 17) & 1) << 35) | (((gj >> 17) & 1) << 34) | (((gi >> 16) & 1) << 33) | (((gj >> 16) & 1) << 32) | (((gi >> 15) & 1) << 31) | (((gj >> 15) & 1) << 30) | (((gi >> 14) & 1) << 29) | (((gj >> 14) & 1) << 28) | (((gi >> 13) & 1) << 27) | (((gj >> 13) & 1) << 26) | (((gi >> 12) & 1) << 25) | (((gj >> 12) & 1) << 24) | (((gi >> 11) & 1) << 23) | (((gj >> 11) & 1) << 22) | (((gi >> 10) & 1) << 21) | (((gj >> 10) & 1) << 20) | (((gi >> 9) & 1) << 19) | (((gj >> 9) & 1) << 18) | (((gi >> 8) & 1) << 17) | (((gj >> 8) & 1) << 16) | (((gi >> 7) & 1) << 15) | (((gj >> 7) & 1) << 14) | (((gi >> 6) & 1) << 13) | (((gj >> 6) & 1) << 12) | (((gi >> 5) & 1) << 11) | (((gj >> 5) & 1) << 10) | (((gi >> 4) & 1) << 9) | (((gj >> 4) & 1) << 8) | (((gi >> 3) & 1) << 7) | (((gj >> 3) & 1) << 6) | (((gi >> 2) & 1) << 5) | (((gj >> 2) & 1) << 4) | (((gi >> 1) & 1) << 3) | (((gj >> 1) & 1) << 2) | (((gi >> 0) & 1) << 1) | (((gj >> 0) & 1) << 0) AS code FROM repij),
repcells AS (SELECT *, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 0) & 31) + 1 AS INTEGER), 1) AS geohash FROM repcd),
needed AS (SELECT DISTINCT geohash FROM logcells),
resolved AS (SELECT geohash, min(areas) AS r FROM repcells WHERE len(areas) > 0 GROUP BY geohash),
fills AS (SELECT n.geohash, r.r FROM needed n JOIN resolved r ON n.geohash = r.geohash),
cache AS (SELECT geohash, areas, len(list_filter(string_split(areas, ','), lambda p: p <> '')) = 0 AS empty FROM geo_cache)
SELECT coalesce(c.geohash, f.geohash) AS geohash,
       CASE WHEN c.geohash IS NULL THEN array_to_string(f.r, ',')
            WHEN c.empty AND f.r IS NOT NULL THEN array_to_string(f.r, ',')
            ELSE c.areas END AS areas
FROM cache c FULL OUTER JOIN fills f ON c.geohash = f.geohash
