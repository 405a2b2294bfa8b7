WITH days AS (
  SELECT unnest(generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS d
), held AS (
  SELECT e.scheduleMainId, days.d, e.endTime - e.startTime + CASE WHEN e.endTime < e.startTime THEN 86400 ELSE 0 END AS seconds
  FROM schedule_entries e
  JOIN days ON (e.isRepeat AND dayofweek(days.d) = e.day) OR (NOT e.isRepeat AND days.d = e.selectedDate)
  WHERE e.eventId IN (SELECT eventId FROM class_types WHERE isActive)
), teachers AS (
  SELECT DISTINCT s.scheduleLocationId, p.userId FROM schedule_staff s JOIN profiles p ON p.profileId = s.profileId
)
SELECT t.userId, l.locationId, count(*) AS classes, sum(held.seconds) / 3600.0 AS hours
FROM held
JOIN schedule_locations l ON l.scheduleMainId = held.scheduleMainId
JOIN teachers t ON t.scheduleLocationId = l.scheduleLocationId
WHERE held.seconds IS NOT NULL
GROUP BY ALL
