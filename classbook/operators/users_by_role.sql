-- Instructors with profile text, one row per profile studio.
SELECT u.userId, u.name, u.email, u.phone, u.photoURL, u.isActive, p.skills, p.description, p.url
FROM user_roles ur JOIN users u ON u.userId = ur.userId
LEFT JOIN (SELECT p.*, l.loc FROM profiles p
           LEFT JOIN (SELECT profileId, unnest(locations) AS loc FROM profiles) l ON l.profileId = p.profileId) p
       ON p.userId = u.userId
WHERE ur.roleId = 5
