-- Region report grouped also by each row's outcome flags and amounts.
WITH r AS (
  SELECT provincename, cityname,
         CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END AS b, CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END AS w,
         CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS i, CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS c,
         CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN winprice / 1000 ELSE 0.0 END AS spend,
         CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN adpayment / 1000 ELSE 0.0 END AS cost,
         CASE WHEN requestmode = 1 AND processnode >= 1 THEN 1 ELSE 0 END AS f_raw_requests,
         CASE WHEN requestmode = 1 AND processnode >= 2 THEN 1 ELSE 0 END AS f_valid_requests,
         CASE WHEN requestmode = 1 AND processnode >= 3 THEN 1 ELSE 0 END AS f_ad_requests,
         CASE WHEN iseffective = 1 AND isbilling = 1 AND isbid = 1 THEN 1 ELSE 0 END AS f_bids,
         CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0 THEN 1 ELSE 0 END AS f_wins,
         CASE WHEN requestmode = 2 AND iseffective = 1 THEN 1 ELSE 0 END AS f_impressions,
         CASE WHEN requestmode = 3 AND iseffective = 1 THEN 1 ELSE 0 END AS f_clicks
  FROM bid_log
)
SELECT provincename, cityname,
       CAST(sum(f_raw_requests) AS BIGINT) AS raw_requests,
       CAST(sum(f_valid_requests) AS BIGINT) AS valid_requests,
       CAST(sum(f_ad_requests) AS BIGINT) AS ad_requests,
       CAST(sum(f_bids) AS BIGINT) AS bids,
       CAST(sum(f_wins) AS BIGINT) AS wins,
       CASE WHEN b = 0 THEN NULL ELSE CAST(w AS DOUBLE) / b END AS win_rate,
       CAST(sum(f_impressions) AS BIGINT) AS impressions, CAST(sum(f_clicks) AS BIGINT) AS clicks,
       CASE WHEN i = 0 THEN NULL ELSE CAST(c AS DOUBLE) / i END AS click_rate, cost, spend
FROM r
GROUP BY provincename, cityname, b, w, i, c, spend, cost
