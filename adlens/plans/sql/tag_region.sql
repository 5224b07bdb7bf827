-- Province and city tags.
SELECT sessionid, 'region' AS family, tag, 1 AS weight
FROM (
  SELECT sessionid, 'ZP' || provincename AS tag FROM bid_log WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL
  SELECT sessionid, 'ZP' || cityname AS tag FROM bid_log WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
)
