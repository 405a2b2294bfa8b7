-- Class types named by the (accountId, eventId) of deactivation request bodies.
SELECT * FROM class_types c
WHERE EXISTS (SELECT 1 FROM api_requests r
              WHERE r.route = '/event/deactivate-event' AND json_valid(r.body) AND json_type(r.body) = 'OBJECT'
                AND TRY_CAST(r.body ->> '$.accountId' AS BIGINT) = c.accountId
                AND TRY_CAST(r.body ->> '$.eventId' AS BIGINT) = c.eventId)
