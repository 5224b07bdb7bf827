-- Strict funnel by dictionary-filled app name.
WITH dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
),
named AS (
  SELECT l.*, CASE WHEN coalesce(regexp_matches(l.appname, '[^\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]'), false) THEN l.appname ELSE coalesce(d.dict_name, 'unknow') END AS filled
  FROM bid_log l LEFT JOIN dict d ON l.appid = d.appid
)
SELECT filled AS appname,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (1, 2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode IN (2, 3) THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode = 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN CAST(winprice AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS spend,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 AND iswin = 1 AND adorderid <> 0 THEN CAST(adpayment AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS cost
FROM named
GROUP BY filled
