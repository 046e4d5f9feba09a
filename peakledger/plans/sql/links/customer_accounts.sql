-- The exact form of every cleaned customer's account.
SELECT
    customer_id,
    nullif(replace(regexp_replace(utility_account_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '.0', ''), '') AS account
FROM clean_crm_customers
