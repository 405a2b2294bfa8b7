WITH cohorts AS (
  SELECT memberId, date_trunc('month', signupDate) AS cohort FROM members WHERE signupDate IS NOT NULL
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
), months AS (
  SELECT DISTINCT memberId, date_trunc('month', CAST(attendanceDate AS DATE)) AS month FROM check_ins
), active AS (
  SELECT cohort, month, count(*) AS active_members FROM cohorts JOIN months USING (memberId) WHERE month >= cohort GROUP BY cohort, month
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since,
       cohort_size, active_members, active_members / cohort_size AS retention
FROM active JOIN sizes USING (cohort)
