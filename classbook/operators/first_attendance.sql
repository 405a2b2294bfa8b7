-- Each member's check-in with the lowest attendanceId.
SELECT memberId, attendanceId, locationId, eventId, attendanceDate
FROM (SELECT *, row_number() OVER (PARTITION BY memberId ORDER BY attendanceId) AS rn
      FROM check_ins WHERE memberId IS NOT NULL)
WHERE rn = 1
