-- Top 20 regions by raw requests.
WITH g AS (
  SELECT provincename AS provincename, cityname AS cityname,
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
SELECT provincename, cityname, raw_requests, valid_requests, ad_requests, bids, wins,
       CASE WHEN bids = 0 THEN NULL ELSE wins / bids END AS win_rate,
       impressions, clicks,
       CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS click_rate, cost, spend
FROM g
ORDER BY raw_requests DESC, provincename ASC NULLS FIRST, cityname ASC NULLS FIRST
LIMIT 20
