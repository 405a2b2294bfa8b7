WITH visits AS (
  SELECT DISTINCT memberId, locationId, eventId, CAST(attendanceDate AS DATE) AS day
  FROM check_ins WHERE memberId IS NOT NULL AND locationId IS NOT NULL AND attendanceDate IS NOT NULL
)
SELECT v.locationId, strftime(v.day, '%Y-%m') AS month, any_value(l.accountId) AS accountId, count(*) AS visits,
       count(DISTINCT v.memberId) AS members, count(*) FILTER (v.eventId IS NULL) AS open_gym_visits,
       CAST(coalesce(sum(c.costToAttend) FILTER (c.isCostToAttend), 0) AS DECIMAL(20,2)) AS fees
FROM visits v
LEFT JOIN locations l ON l.locationId = v.locationId
LEFT JOIN class_types c ON c.eventId = v.eventId
GROUP BY v.locationId, month
