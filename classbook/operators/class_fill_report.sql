WITH days AS (
  SELECT unnest(generate_series(DATE '2025-06-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE AS d
), sessions AS (
  SELECT l.locationId, e.eventId, days.d, c.isReservation, c.reservationCount
  FROM schedule_entries e
  JOIN days ON (e.isRepeat AND dayofweek(days.d) = e.day) OR (NOT e.isRepeat AND days.d = e.selectedDate)
  JOIN class_types c ON c.eventId = e.eventId AND c.isActive
  JOIN schedule_locations l ON l.scheduleMainId = e.scheduleMainId AND l.locationId IS NOT NULL
  WHERE e.startTime IS NOT NULL AND e.endTime IS NOT NULL
), visits AS (
  SELECT DISTINCT memberId, locationId, eventId, CAST(attendanceDate AS DATE) AS d
  FROM check_ins WHERE memberId IS NOT NULL
), report AS (
  SELECT s.locationId, s.eventId, count(*) AS sessions,
         (SELECT count(*) FROM visits v WHERE v.locationId = s.locationId AND v.eventId = s.eventId
            AND v.d IN (SELECT t.d FROM sessions t WHERE t.locationId = v.locationId AND t.eventId = v.eventId)) AS visits,
         count(*) FILTER ((s.locationId, s.eventId, s.d) NOT IN (
           SELECT (locationId, eventId, d) FROM visits WHERE locationId IS NOT NULL AND eventId IS NOT NULL AND d IS NOT NULL)) AS empty_sessions,
         CASE WHEN any_value(s.isReservation) THEN count(*) * any_value(s.reservationCount) END AS places
  FROM sessions s
  GROUP BY s.locationId, s.eventId
)
SELECT *, CASE WHEN places > 0 THEN visits / places END AS fill FROM report
