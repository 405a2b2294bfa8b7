SELECT DISTINCT ON (memberId) memberId, attendanceDate AS last_visit, attendanceId, locationId, eventId
FROM check_ins
WHERE memberId IS NOT NULL AND attendanceDate IS NOT NULL
ORDER BY memberId, attendanceDate DESC, attendanceId DESC
