WITH owned AS (
  SELECT accountId, 'accounts' AS table_name FROM accounts
  UNION ALL SELECT accountId, 'locations' FROM locations
  UNION ALL SELECT accountId, 'users' FROM users
  UNION ALL SELECT accountId, 'class_types' FROM class_types
  UNION ALL SELECT accountId, 'schedule_entries' FROM schedule_entries
  UNION ALL SELECT u.accountId, 'user_roles' FROM user_roles r LEFT JOIN users u ON u.userId = r.userId
  UNION ALL SELECT u.accountId, 'profiles' FROM profiles p LEFT JOIN users u ON u.userId = p.userId
  UNION ALL SELECT e.accountId, 'schedule_locations' FROM schedule_locations l
            LEFT JOIN schedule_entries e ON e.scheduleMainId = l.scheduleMainId
  UNION ALL SELECT e.accountId, 'schedule_staff' FROM schedule_staff s
            LEFT JOIN schedule_locations l ON l.scheduleLocationId = s.scheduleLocationId
            LEFT JOIN schedule_entries e ON e.scheduleMainId = l.scheduleMainId
  UNION ALL SELECT l.accountId, 'members' FROM members m LEFT JOIN locations l ON l.locationId = m.homeLocationId
  UNION ALL SELECT l.accountId, 'check_ins' FROM check_ins c LEFT JOIN locations l ON l.locationId = c.locationId
)
SELECT accountId, table_name, count(*) AS row_count FROM owned GROUP BY ALL
