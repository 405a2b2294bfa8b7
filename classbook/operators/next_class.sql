-- Next class per studio at or after 2025-06-18 12:00 (a Wednesday, weekday 3).
WITH cand AS (
  SELECT sl.locationId, s.scheduleMainId, e.eventId, e.eventName,
         CASE WHEN s.isRepeat = false THEN CAST(s.selectedDate AS TIMESTAMP) + to_seconds(s.startTime)
              WHEN s.isRepeat = true AND s.day BETWEEN 0 AND 6 THEN
                CASE WHEN DATE '2025-06-18' + CAST(((s.day - 3) % 7 + 7) % 7 AS INTEGER) + to_seconds(s.startTime)
                          < TIMESTAMP '2025-06-18 12:00:00'
                     THEN DATE '2025-06-18' + CAST(((s.day - 3) % 7 + 7) % 7 AS INTEGER) + to_seconds(s.startTime) + INTERVAL 7 DAY
                     ELSE DATE '2025-06-18' + CAST(((s.day - 3) % 7 + 7) % 7 AS INTEGER) + to_seconds(s.startTime) END
         END AS startsAt
  FROM schedule_entries s
  JOIN class_types e ON s.eventId = e.eventId AND e.isActive = true
  JOIN schedule_locations sl ON sl.scheduleMainId = s.scheduleMainId AND sl.locationId IS NOT NULL)
SELECT locationId, arg_min(scheduleMainId, (startsAt, scheduleMainId)) AS scheduleMainId,
       arg_min(eventId, (startsAt, scheduleMainId)) AS eventId,
       arg_min(eventName, (startsAt, scheduleMainId)) AS eventName, min(startsAt) AS startsAt
FROM cand WHERE startsAt >= TIMESTAMP '2025-06-18 12:00:00'
GROUP BY locationId
