-- uses: strict_payloads
SELECT DISTINCT request_id, batch_id, payload
FROM inbox_events ANTI JOIN strict_payloads USING (payload)
WHERE payload IS NOT NULL
