WITH visits AS (
  SELECT DISTINCT memberId, locationId, eventId, CAST(attendanceDate AS DATE) AS day
  FROM check_ins WHERE memberId IS NOT NULL AND locationId IS NOT NULL AND attendanceDate IS NOT NULL
), fees AS (
  SELECT v.memberId, sum(c.costToAttend) AS fees
  FROM visits v JOIN class_types c ON c.eventId = v.eventId
  WHERE c.isCostToAttend AND strftime(v.day, '%Y-%m') = '2025-06'
  GROUP BY v.memberId
), owed AS (
  SELECT m.memberId,
         CAST(coalesce(CASE WHEN m.isActive AND strftime(m.renewalDate, '%Y-%m') = '2025-06' THEN p.cost END, 0) AS DECIMAL(10,2)) AS plan_cost,
         CAST(coalesce(f.fees, 0) AS DECIMAL(20,2)) AS class_fees
  FROM members m
  LEFT JOIN lookups p ON p.kind = 'plan' AND p.lookupId = m.memberPlanId
  LEFT JOIN fees f ON f.memberId = m.memberId
)
SELECT memberId, plan_cost, class_fees, CAST(plan_cost + class_fees AS DECIMAL(20,2)) AS total
FROM owed WHERE plan_cost <> 0 OR class_fees <> 0
