-- Envelopes equal in key, value and timestamp to the record at the previous offset of their partition.
WITH env AS (
  SELECT topic, "partition", "offset", key, value, "timestamp" FROM pageview_topic
  UNION ALL
  SELECT topic, "partition", "offset", key, value, "timestamp" FROM user_topic
)
SELECT c.topic, c."partition", c."offset", c."timestamp"
FROM env c
WHERE EXISTS (
  SELECT 1 FROM env p
  WHERE p.topic = c.topic AND p."partition" = c."partition" AND p."offset" = c."offset" - 1
    AND p.key IS NOT DISTINCT FROM c.key AND p.value IS NOT DISTINCT FROM c.value
    AND p."timestamp" = c."timestamp"
)
