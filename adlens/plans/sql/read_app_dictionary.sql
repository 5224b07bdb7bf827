-- One dictionary name per app id, the latest line winning.
WITH dict AS (
  SELECT f[5] AS appid, arg_max(f[2], line_no) AS dict_name
  FROM (SELECT line_no, string_split(line, chr(9)) AS f FROM app_dict_lines)
  WHERE len(f) >= 5
  GROUP BY f[5]
)
SELECT appid, dict_name FROM dict
