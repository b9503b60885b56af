-- with: _decoded
, senders AS (SELECT msg_key AS site, count(*) AS records FROM records GROUP BY msg_key)
SELECT site, 'unlisted' AS kind, records FROM senders WHERE site NOT IN (SELECT site FROM greenhouses)
UNION ALL
SELECT site, 'silent' AS kind, CAST(0 AS BIGINT) AS records FROM greenhouses WHERE site NOT IN (SELECT site FROM senders)
