WITH days AS (
  SELECT unnest(generate_series(DATE '2025-06-15', DATE '2025-06-21', INTERVAL 1 DAY))::DATE AS d
), taught AS (
  SELECT DISTINCT p.userId, l.scheduleLocationId, days.d, l.locationId, e.scheduleMainId,
         epoch(days.d) + e.startTime AS starts,
         epoch(days.d) + e.endTime + CASE WHEN e.endTime < e.startTime THEN 86400 ELSE 0 END AS ends
  FROM schedule_entries e
  JOIN days ON (e.isRepeat AND dayofweek(days.d) = e.day) OR (NOT e.isRepeat AND days.d = e.selectedDate)
  JOIN class_types c ON c.eventId = e.eventId AND c.isActive
  JOIN schedule_locations l ON l.scheduleMainId = e.scheduleMainId AND l.locationId IS NOT NULL
  JOIN schedule_staff s ON s.scheduleLocationId = l.scheduleLocationId
  JOIN profiles p ON p.profileId = s.profileId
)
SELECT a.userId, a.scheduleLocationId, a.d AS class_date, a.locationId, a.scheduleMainId, count(*) AS clashes
FROM taught a
JOIN taught b ON a.userId = b.userId AND a.starts < b.ends AND b.starts < a.ends
  AND NOT (a.scheduleMainId = b.scheduleMainId AND a.locationId = b.locationId AND a.d = b.d)
GROUP BY ALL
