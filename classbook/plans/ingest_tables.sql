-- Rows read, written and quarantined per table; a row fails when a required column is NULL.
SELECT 'accounts' AS table_name, count(*) AS rows_read,
       count(*) FILTER (WHERE accountId IS NOT NULL AND accountCode IS NOT NULL) AS rows_written,
       count(*) FILTER (WHERE accountId IS NULL OR accountCode IS NULL) AS rows_quarantined FROM accounts
UNION ALL SELECT 'locations', count(*), count(locationId), count(*) - count(locationId) FROM locations
UNION ALL SELECT 'users', count(*), count(*) FILTER (WHERE userId IS NOT NULL AND accountId IS NOT NULL),
       count(*) FILTER (WHERE userId IS NULL OR accountId IS NULL) FROM users
UNION ALL SELECT 'user_roles', count(*), count(userId), count(*) - count(userId) FROM user_roles
UNION ALL SELECT 'profiles', count(*), count(*) FILTER (WHERE profileId IS NOT NULL AND userId IS NOT NULL),
       count(*) FILTER (WHERE profileId IS NULL OR userId IS NULL) FROM profiles
UNION ALL SELECT 'class_types', count(*), count(eventId), count(*) - count(eventId) FROM class_types
UNION ALL SELECT 'schedule_entries', count(*),
       count(*) FILTER (WHERE scheduleMainId IS NOT NULL AND eventId IS NOT NULL),
       count(*) FILTER (WHERE scheduleMainId IS NULL OR eventId IS NULL) FROM schedule_entries
UNION ALL SELECT 'schedule_locations', count(*),
       count(*) FILTER (WHERE scheduleLocationId IS NOT NULL AND scheduleMainId IS NOT NULL),
       count(*) FILTER (WHERE scheduleLocationId IS NULL OR scheduleMainId IS NULL) FROM schedule_locations
UNION ALL SELECT 'schedule_staff', count(*),
       count(*) FILTER (WHERE scheduleLocationId IS NOT NULL AND profileId IS NOT NULL),
       count(*) FILTER (WHERE scheduleLocationId IS NULL OR profileId IS NULL) FROM schedule_staff
UNION ALL SELECT 'members', count(*), count(memberId), count(*) - count(memberId) FROM members
UNION ALL SELECT 'check_ins', count(*), count(attendanceId), count(*) - count(attendanceId) FROM check_ins
UNION ALL SELECT 'api_requests', count(*),
       count(*) FILTER (WHERE request_id IS NOT NULL AND receivedAt IS NOT NULL AND route IS NOT NULL
                        AND body IS NOT NULL),
       count(*) FILTER (WHERE request_id IS NULL OR receivedAt IS NULL OR route IS NULL OR body IS NULL)
FROM api_requests
