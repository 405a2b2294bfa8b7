-- Every check-in numbered by studio (NULL first), then id.
SELECT row_number() OVER (ORDER BY locationId NULLS FIRST, attendanceId) AS position,
       attendanceId, memberId, locationId, eventId, attendanceDate
FROM check_ins
