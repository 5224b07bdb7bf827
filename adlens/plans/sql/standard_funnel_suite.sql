-- All six standard reports stacked.
WITH g AS (
  SELECT 'region' AS dimension, CAST(provincename AS VARCHAR) AS key1, CAST(cityname AS VARCHAR) AS key2,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(winprice AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS spend,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(adpayment AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS cost
  FROM bid_log
  GROUP BY ALL
  UNION ALL
  SELECT 'carrier' AS dimension, CAST(CASE ispid WHEN 1 THEN '电信' WHEN 2 THEN '联通' WHEN 3 THEN '移动' ELSE '其他' END AS VARCHAR) AS key1, CAST(NULL AS VARCHAR) AS key2,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(winprice AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS spend,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(adpayment AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS cost
  FROM bid_log
  GROUP BY ALL
  UNION ALL
  SELECT 'network' AS dimension, CAST(CASE WHEN networkmannername IN ('2G', '3G', '4G', 'WiFi') THEN networkmannername ELSE '其他' END AS VARCHAR) AS key1, CAST(networkmannerid AS VARCHAR) AS key2,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(winprice AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS spend,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(adpayment AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS cost
  FROM bid_log
  GROUP BY ALL
  UNION ALL
  SELECT 'device_type' AS dimension, CAST(CASE devicetype WHEN 1 THEN '手机' WHEN 2 THEN '平板' ELSE '其他' END AS VARCHAR) AS key1, CAST(devicetype AS VARCHAR) AS key2,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(winprice AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS spend,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(adpayment AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS cost
  FROM bid_log
  GROUP BY ALL
  UNION ALL
  SELECT 'os' AS dimension, CAST(CASE client WHEN 1 THEN 'Andriod' WHEN 2 THEN 'IOS' WHEN 3 THEN 'wp' ELSE '其他' END AS VARCHAR) AS key1, CAST(client AS VARCHAR) AS key2,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(winprice AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS spend,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(adpayment AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS cost
  FROM bid_log
  GROUP BY ALL
  UNION ALL
  SELECT 'media' AS dimension, CAST(appname AS VARCHAR) AS key1, CAST(appid AS VARCHAR) AS key2,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS raw_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END) AS BIGINT) AS valid_requests,
       CAST(sum(CASE WHEN requestmode = 1 AND processnode >= 3 THEN 1 ELSE 0 END) AS BIGINT) AS ad_requests,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END) AS BIGINT) AS bids,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END) AS BIGINT) AS wins,
       CAST(sum(CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS impressions,
       CAST(sum(CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(winprice AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS spend,
       CAST(sum(CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN CAST(adpayment AS DECIMAL(38,6)) ELSE 0 END) AS DOUBLE) / 1000 AS cost
  FROM bid_log
  GROUP BY ALL
)
SELECT dimension, key1, key2, raw_requests, valid_requests, ad_requests, bids, wins,
       CASE WHEN bids = 0 THEN NULL ELSE wins / bids END AS win_rate,
       impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS click_rate, cost, spend
FROM g
