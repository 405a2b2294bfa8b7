-- City and state per tenant zip from the studios' zip directory, lowest (city, state) per zip.
WITH dir AS (SELECT locationZip AS zip, arg_min(locationCity, (locationCity, locationState)) AS city,
                    arg_min(locationState, (locationCity, locationState)) AS state_code
             FROM (SELECT DISTINCT locationZip, locationCity, locationState FROM locations WHERE locationZip IS NOT NULL)
             GROUP BY locationZip)
SELECT a.accountId, a.accountZip, d.city, d.state_code FROM accounts a LEFT JOIN dir d ON d.zip = a.accountZip
