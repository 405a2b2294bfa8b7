-- Sunday-based week number of each entry's date.
SELECT scheduleMainId, selectedDate, CAST(strftime(selectedDate, '%U') AS INTEGER) AS week FROM schedule_entries
