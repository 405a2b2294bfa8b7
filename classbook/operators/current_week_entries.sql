-- Entries of the week of 2025-06-18 (Sunday-based weeks cut at New Year).
SELECT scheduleMainId, accountId, eventId, day, startTime, endTime, selectedDate, isRepeat, isActive
FROM schedule_entries s
WHERE s.isRepeat = true
   OR (s.isRepeat = false AND strftime(s.selectedDate, '%U') = strftime(DATE '2025-06-18', '%U')
       AND year(s.selectedDate) = 2025)
