-- One row per user with a known role other than SuperAdmin: roles, profile maxima and studios.
WITH role(roleId, roleName) AS (VALUES (1, 'SuperAdmin'), (2, 'Owner'), (3, 'Admin'), (4, 'LocalAdmin'),
                                       (5, 'Instructor'), (6, 'Staff')),
loc AS (SELECT userId, unnest(locations) AS l FROM profiles)
SELECT u.userId, u.accountId, u.name, u.email, u.phone, u.phone2, u.address, u.city, u.state, u.zip,
       u.photoURL, u.isActive, u.resetPassword, u.createdBy, u.updatedBy,
       (SELECT string_agg(roleName, ', ' ORDER BY roleId) FROM (SELECT DISTINCT r.roleId, r.roleName
          FROM user_roles ur JOIN role r ON r.roleId = ur.roleId WHERE ur.userId = u.userId AND ur.roleId <> 1)) AS roleNames,
       (SELECT string_agg(CAST(roleId AS VARCHAR), ',' ORDER BY roleId) FROM (SELECT DISTINCT r.roleId
          FROM user_roles ur JOIN role r ON r.roleId = ur.roleId WHERE ur.userId = u.userId AND ur.roleId <> 1)) AS roleId,
       (SELECT max(profileId) FROM profiles p WHERE p.userId = u.userId) AS profileId,
       (SELECT max(description COLLATE "binary") FROM profiles p WHERE p.userId = u.userId) AS profileDescription,
       (SELECT max(skills) FROM profiles p WHERE p.userId = u.userId) AS profileSkills,
       (SELECT max(url) FROM profiles p WHERE p.userId = u.userId) AS profileURL,
       (SELECT max(l.locationId) FROM loc WHERE loc.userId = u.userId AND l.isHome) AS primaryLocation,
       (SELECT string_agg(CAST(id AS VARCHAR), ',' ORDER BY id) FROM (SELECT DISTINCT l.locationId AS id FROM loc
          WHERE loc.userId = u.userId AND l.isHome = false AND l.locationId IS NOT NULL)) AS altLocations
FROM users u
WHERE EXISTS (SELECT 1 FROM user_roles ur JOIN role r ON r.roleId = ur.roleId WHERE ur.userId = u.userId AND ur.roleId <> 1)
