-- Members numbered by last name compared at primary strength (case and accents ignored; the primary
-- weights are the ICU sort key up to its first level separator), NULL first, then by memberId.
SELECT row_number() OVER (
         ORDER BY regexp_extract(icu_sort_key(lastName, 'en'), '^((?:[0-9A-F]{2})*?)01', 1) NULLS FIRST, memberId
       ) AS position,
       memberId, lastName, firstName
FROM members
