WITH RECURSIVE claims AS (
    SELECT customer_id, 'email:' || email AS key FROM crm_customers WHERE regexp_matches(email, '[^\s\pZ]')
    UNION ALL
    SELECT
        customer_id,
        'account:' || nullif(
            ltrim(replace(regexp_replace(utility_account_number, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '.0', ''), '0'), ''
        )
    FROM crm_customers
), labels(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM crm_customers
    UNION ALL
    SELECT theirs.customer_id, min(changed.group_id)
    FROM labels changed
    JOIN claims mine USING (customer_id)
    JOIN claims theirs USING (key)
    JOIN recurring.labels known ON known.customer_id = theirs.customer_id
    WHERE changed.group_id < known.group_id
    GROUP BY theirs.customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels
