-- Entry times as 12-hour display text and as stored HH:MM:00 text.
SELECT scheduleMainId,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(((startTime % 86400) + 86400) % 86400), '%I:%M %p') AS start_display,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(((endTime % 86400) + 86400) % 86400), '%I:%M %p') AS end_display,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(((startTime % 86400) + 86400) % 86400), '%H:%M:00') AS start_stored,
       strftime(TIMESTAMP '2000-01-01' + to_seconds(((endTime % 86400) + 86400) % 86400), '%H:%M:00') AS end_stored
FROM schedule_entries
