-- Every built-in tagger over every row.
WITH dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
src AS (
  SELECT *, coalesce(CASE WHEN coalesce(regexp_matches(imei, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IM: ' || imei END, CASE WHEN coalesce(regexp_matches(mac, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MC: ' || mac END, CASE WHEN coalesce(regexp_matches(openudid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'OD: ' || openudid END, CASE WHEN coalesce(regexp_matches(androidid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'AD: ' || androidid END, CASE WHEN coalesce(regexp_matches(idfa, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ID: ' || idfa END, CASE WHEN coalesce(regexp_matches(imeimd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMM: ' || imeimd5 END, CASE WHEN coalesce(regexp_matches(macmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCM: ' || macmd5 END, CASE WHEN coalesce(regexp_matches(openudidmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODM: ' || openudidmd5 END, CASE WHEN coalesce(regexp_matches(androididmd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADM: ' || androididmd5 END, CASE WHEN coalesce(regexp_matches(idfamd5, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDM: ' || idfamd5 END, CASE WHEN coalesce(regexp_matches(imeisha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IMS: ' || imeisha1 END, CASE WHEN coalesce(regexp_matches(macsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'MCS: ' || macsha1 END, CASE WHEN coalesce(regexp_matches(openudidsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ODS: ' || openudidsha1 END, CASE WHEN coalesce(regexp_matches(androididsha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'ADS: ' || androididsha1 END, CASE WHEN coalesce(regexp_matches(idfasha1, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'IDS: ' || idfasha1 END) AS user_id FROM bid_log WHERE true
),
srcj AS (SELECT s.*, d.dict_name FROM src s LEFT JOIN dict d ON s.appid = d.appid),
srct AS (
  SELECT s.*, s.parts[p + 1] AS word
  FROM (SELECT *, string_split(keywords, '|') AS parts FROM src WHERE keywords IS NOT NULL) s,
       range(len(s.parts)) r(p)
),
xy AS (SELECT *, coalesce(TRY_CAST(regexp_replace(long, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS x, coalesce(TRY_CAST(regexp_replace(lat, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE), 0.0) AS y FROM src),
ij AS (SELECT *, least(CAST(floor((x + 180) / 360 * 1048576) AS BIGINT), 1048575) AS gi, least(CAST(floor((y + 90) / 180 * 1048576) AS BIGINT), 1048575) AS gj FROM xy WHERE x BETWEEN 73 AND 135 AND y BETWEEN 3 AND 54),
cd AS (SELECT *, (((gi >> 19) & 1) << 39) | (((gj >> 19) & 1) << 38) | (((gi >> 18) & 1) << 37) | (((gj >> 18) & 1) << 36) | (((gi >> 17) & 1) << 35) | (((gj >> 17) & 1) << 34) | (((gi >> 16) & 1) << 33) | (((gj >> 16) & 1) << 32) | (((gi >> 15) & 1) << 31) | (((gj >> 15) & 1) << 30) | (((gi >> 14) & 1) << 29) | (((gj >> 14) & 1) << 28) | (((gi >> 13) & 1) << 27) | (((gj >> 13) & 1) << 26) | (((gi >> 12) & 1) << 25) | (((gj >> 12) & 1) << 24) | (((gi >> 11) & 1) << 23) | (((gj >> 11) & 1) << 22) | (((gi >> 10) & 1) << 21) | (((gj >> 10) & 1) << 20) | (((gi >> 9) & 1) << 19) | (((gj >> 9) & 1) << 18) | (((gi >> 8) & 1) << 17) | (((gj >> 8) & 1) << 16) | (((gi >> 7) & 1) << 15) | (((gj >> 7) & 1) << 14) | (((gi >> 6) & 1) << 13) | (((gj >> 6) & 1) << 12) | (((gi >> 5) & 1) << 11) | (((gj >> 5) & 1) << 10) | (((gi >> 4) & 1) << 9) | (((gj >> 4) & 1) << 8) | (((gi >> 3) & 1) << 7) | (((gj >> 3) & 1) << 6) | (((gi >> 2) & 1) << 5) | (((gj >> 2) & 1) << 4) | (((gi >> 1) & 1) << 3) | (((gj >> 1) & 1) << 2) | (((gi >> 0) & 1) << 1) | (((gj >> 0) & 1) << 0) AS code FROM ij),
srcc AS (SELECT *, substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 35) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 30) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 25) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 20) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 15) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 10) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 5) & 31) + 1 AS INTEGER), 1) || substr('0123456789bcdefghjkmnpqrstuvwxyz', CAST(((code >> 0) & 31) + 1 AS INTEGER), 1) AS geohash FROM cd),
cache AS (SELECT geohash AS cell, list_filter(string_split(areas, ','), lambda p: p <> '') AS a FROM geo_cache),
tagged AS (
  SELECT sessionid, 'ad_slot' AS family, 'LC' || lpad(CAST(adspacetype AS VARCHAR), 2, '0') AS tag FROM src WHERE adspacetype > 0 AND adspacetype < 100
  UNION ALL
  SELECT sessionid, 'ad_slot', 'LC' || CAST(adspacetype AS VARCHAR) FROM src WHERE adspacetype >= 100
  UNION ALL
  SELECT sessionid, 'ad_slot', 'LN' || adspacetypename FROM src WHERE coalesce(regexp_matches(adspacetypename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL
  SELECT sessionid, 'app', CASE WHEN coalesce(regexp_matches(appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN 'APP' || appname ELSE 'APP' || coalesce(dict_name, appid) END FROM srcj WHERE coalesce(regexp_matches(appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) OR coalesce(regexp_matches(appid, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL
  SELECT sessionid, 'channel', 'CN' || CAST(adplatformproviderid AS VARCHAR) FROM src
  UNION ALL
  SELECT sessionid, 'os', CASE client WHEN 1 THEN 'Andriod_D00010001' WHEN 2 THEN 'IOS_D00010002' WHEN 3 THEN 'WinPhone_D00010003' ELSE '其它D00010004' END FROM src
  UNION ALL
  SELECT sessionid, 'network', CASE networkmannerid WHEN 1 THEN 'WIFI_D00020001' WHEN 2 THEN '４G_D00020002' WHEN 3 THEN '３G_D00020003' WHEN 4 THEN '2G_D00020004' ELSE '_D00020005' END FROM src
  UNION ALL
  SELECT sessionid, 'carrier', CASE ispid WHEN 1 THEN '移动_D0003001' WHEN 2 THEN '联通_D0003002' WHEN 3 THEN '电信_D0003003' ELSE '_D00030004' END FROM src
  UNION ALL
  SELECT sessionid, 'region', 'ZP' || provincename FROM src WHERE coalesce(regexp_matches(provincename, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL
  SELECT sessionid, 'region', 'ZP' || cityname FROM src WHERE coalesce(regexp_matches(cityname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false)
  UNION ALL
  SELECT sessionid, 'keyword', 'K' || word FROM srct WHERE (length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8 AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
  UNION ALL
  SELECT sessionid, 'business_area', unnest(cache.a) FROM srcc JOIN cache ON srcc.geohash = cache.cell
)
SELECT sessionid, family, tag, 1 AS weight FROM tagged
