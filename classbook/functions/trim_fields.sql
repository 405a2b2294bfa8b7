-- Studio text with white space of every kind removed at both ends.
SELECT locationId,
       regexp_replace(locationName, '^[\s\x{000B}\p{Z}\x{FEFF}]+|[\s\x{000B}\p{Z}\x{FEFF}]+$', '', 'g') AS locationName,
       regexp_replace(locationAddress, '^[\s\x{000B}\p{Z}\x{FEFF}]+|[\s\x{000B}\p{Z}\x{FEFF}]+$', '', 'g') AS locationAddress,
       regexp_replace(locationCity, '^[\s\x{000B}\p{Z}\x{FEFF}]+|[\s\x{000B}\p{Z}\x{FEFF}]+$', '', 'g') AS locationCity,
       regexp_replace(locationState, '^[\s\x{000B}\p{Z}\x{FEFF}]+|[\s\x{000B}\p{Z}\x{FEFF}]+$', '', 'g') AS locationState,
       regexp_replace(locationZip, '^[\s\x{000B}\p{Z}\x{FEFF}]+|[\s\x{000B}\p{Z}\x{FEFF}]+$', '', 'g') AS locationZip,
       regexp_replace(locationPhone, '^[\s\x{000B}\p{Z}\x{FEFF}]+|[\s\x{000B}\p{Z}\x{FEFF}]+$', '', 'g') AS locationPhone,
       regexp_replace(locationEmail, '^[\s\x{000B}\p{Z}\x{FEFF}]+|[\s\x{000B}\p{Z}\x{FEFF}]+$', '', 'g') AS locationEmail
FROM locations
