WITH tidied AS (
    SELECT *, replace(regexp_replace(utility_account_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '.0', '') AS account
    FROM crm_customers
)
SELECT
    * EXCLUDE (account) REPLACE (
        if(regexp_full_match(account, '\d{1,6}'), lpad(account, 7, '0'), account) AS utility_account_number
    ),
    count(email) OVER (PARTITION BY email) > 1 AS duplicate_customer_flag
FROM tidied
