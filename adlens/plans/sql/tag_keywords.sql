-- Keyword tags of usable length that are not stop words.
WITH tok AS (
  SELECT sessionid, CAST(pos AS INTEGER) AS pos, parts[pos + 1] AS word
  FROM (SELECT sessionid, string_split(keywords, '|') AS parts FROM bid_log WHERE keywords IS NOT NULL),
       range(len(parts)) t(pos)
)
SELECT sessionid, 'keyword' AS family, 'K' || word AS tag, 1 AS weight
FROM tok
WHERE (length(word) + length(regexp_replace(word, '[^\x{10000}-\x{10FFFF}]', '', 'g'))) BETWEEN 3 AND 8
  AND word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)
