-- Active studios of all tenants.
SELECT * FROM locations WHERE isActive = true
