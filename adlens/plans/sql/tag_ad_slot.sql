-- Ad-slot type code and name tags.
SELECT sessionid, 'ad_slot' AS family, tag, 1 AS weight
FROM (
  SELECT sessionid, 'LC' || lpad(CAST(adspacetype AS VARCHAR), 2, '0') AS tag FROM bid_log WHERE adspacetype > 0 AND adspacetype < 100
  UNION ALL
  SELECT sessionid, 'LC' || CAST(adspacetype AS VARCHAR) AS tag FROM bid_log WHERE adspacetype >= 100
  UNION ALL
  SELECT sessionid, 'LN' || adspacetypename AS tag FROM bid_log WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
)
