-- Each member as one JSON object with all thirteen columns, NULL fields kept, dates as yyyy-MM-dd.
SELECT memberId, CAST(to_json({'memberId': memberId, 'memberPlanId': memberPlanId, 'homeLocationId': homeLocationId,
       'firstName': firstName, 'lastName': lastName, 'phone': phone, 'email': email, 'birthday': birthday,
       'contactName': contactName, 'contactPhone': contactPhone, 'signupDate': signupDate,
       'renewalDate': renewalDate, 'isActive': isActive}) AS VARCHAR) AS json
FROM members
