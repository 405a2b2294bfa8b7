-- Password-set messages for users flagged for reset, with a link carrying account, user and code.
SELECT u.userId, u.email AS recipient,
       'https://app.example/reset-password?accountId=' || u.accountId || '&userId=' || u.userId
         || '&accountCode=' || a.accountCode AS link,
       'Set your password' AS subject,
       'Hello ' || coalesce(u.name, '') || ',' || chr(10) || chr(10) || 'Use this link to set your password:' || chr(10)
         || 'https://app.example/reset-password?accountId=' || u.accountId || '&userId=' || u.userId
         || '&accountCode=' || a.accountCode || chr(10) || chr(10)
         || 'If you did not expect this message you can ignore it.' || chr(10) AS body
FROM users u JOIN accounts a ON a.accountId = u.accountId
WHERE u.resetPassword = true AND u.email IS NOT NULL
