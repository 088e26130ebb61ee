--STANDALONE
-- Unread messages of the feed sender: decoded .xlsx attachments of the two feeds.
WITH att AS (
    SELECT message_id, sender, is_read, CAST(generate_subscripts(attachments, 1) - 1 AS INTEGER) AS position,
        unnest(attachments) AS a
    FROM mail_messages WHERE attachments IS NOT NULL
),
labelled AS (
    SELECT *, CASE WHEN contains(a.name, 'CallLogLastWeek') THEN 'legs'
                   WHEN contains(a.name, 'AbandonedCallslastweek') OR contains(a.name, 'AbanodonedCallslastweek') THEN 'abandoned'
              END AS feed
    FROM att
)
SELECT message_id, position, a.name AS name, feed, from_base64(a.content_b64) AS content,
    CAST(octet_length(from_base64(a.content_b64)) AS BIGINT) AS size
FROM labelled
WHERE sender = 'export@dealer-feed.example' AND NOT is_read AND suffix(a.name, '.xlsx')
  AND length(a.content_b64) > 0 AND feed IS NOT NULL
