-- Instructors listing studio 1 in a profile, as home or alternate.
SELECT u.userId, u.name, u.email, u.phone, u.photoURL, u.isActive, p.skills, p.description, p.url
FROM user_roles ur JOIN users u ON u.userId = ur.userId
JOIN (SELECT userId, skills, description, url, unnest(locations) AS loc FROM profiles) p ON p.userId = u.userId
WHERE ur.roleId = 5 AND p.loc.locationId = 1
