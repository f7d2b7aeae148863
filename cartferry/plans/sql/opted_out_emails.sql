-- The emails that refuse marketing.
SELECT DISTINCT lower(trim(email, ' ')) AS email FROM email_lists
WHERE email IS NOT NULL
    AND (list_name = 'unsubscribe' OR (list_name = 'newsletter' AND subscriber_status = 3))
