-- Every check-in once per arrival, with its UTC year and month.
SELECT attendanceId, memberId, locationId, eventId, attendanceDate,
       strftime(attendanceDate AT TIME ZONE 'UTC', '%Y-%m') AS attendanceMonth
FROM check_ins
