-- Geohash cell of each in-bounds row.
WITH xy AS (
  SELECT *, coalesce(TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS x, coalesce(TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS y FROM bid_log
),
ij AS (
  SELECT *, least(CAST(floor((x + 180) / 360 * 1048576) AS BIGINT), 1048575) AS gi, least(CAST(floor((y + 90) / 180 * 1048576) AS BIGINT), 1048575) AS gj FROM xy WHERE x BETWEEN 73 AND 135 AND y BETWEEN 3 AND 54
),
cd AS (
  SELECT *, (((gi >> 19) & 1) << 39) | (((gj >> 19) & 1) << 38) | (((gi >> 18) & 1) << 37) | (((gj >> 18) & 1) << 36) | (((gi >> 17) & 1) << 35) | (((gj >> 17) & 1) << 34) | (((gi >> 16) & 1) << 33) | (((gj >> 16) & 1) << 32) | (((gi >> 15) & 1) << 31) | (((gj >> 15) & 1) << 30) | (((gi >> 14) & 1) << 29) | (((gj >> 14) & 1) << 28) | (((gi >> 13) & 1) << 27) | (((gj >> 13) & 1) << 26) | (((gi >> 12) & 1) << 25) | (((gj >> 12) & 1) << 24) | (((gi >> 11) & 1) << 23) | (((gj >> 11) & 1) << 22) | (((gi >> 10) & 1) << 21) | (((gj >> 10) & 1) << 20) | (((gi >> 9) & 1) << 19) | (((gj >> 9) & 1) << 18) | (((gi >> 8) & 1) << 17) | (((gj >> 8) & 1) << 16) | (((gi >> 7) & 1) << 15) | (((gj >> 7) & 1) << 14) | (((gi >> 6) & 1) << 13) | (((gj >> 6) & 1) << 12) | (((gi >> 5) & 1) << 11) | (((gj >> 5) & 1) << 10) | (((gi >> 4) & 1) << 9) | (((gj >> 4) & 1) << 8) | (((gi >> 3) & 1) << 7) | (((gj >> 3) & 1) << 6) | (((gi >> 2) & 1) << 5) | (((gj >> 2) & 1) << 4) | (((gi >> 1) & 1) << 3) | (((gj >> 1) & 1) << 2) | (((gi >> 0) & 1) << 1) | (((gj >> 0) & 1) << 0) AS code FROM ij
),
cells AS (
  SELECT *, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 0) & 31) + 1 AS INTEGER), 1) AS geohash FROM cd
)
SELECT sessionid, geohash FROM cells
