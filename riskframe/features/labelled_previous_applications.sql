SELECT *
FROM (SELECT sk_id_curr, target FROM application_train)
LEFT JOIN previous_application USING (sk_id_curr)
