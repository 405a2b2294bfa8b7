-- Active class types of all tenants in the picker's columns.
SELECT accountId, eventId, eventName, eventDescription, isReservation, reservationCount, isCostToAttend,
       costToAttend, isActive
FROM class_types WHERE isActive = true
