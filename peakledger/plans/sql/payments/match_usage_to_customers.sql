SELECT
    utility_account_id,
    event_id,
    customer_id,
    kw_reduced,
    utility_account_number = utility_account_id AS exact_match,
    count(*) OVER (PARTITION BY utility_account_id, event_id) AS matching_customers
FROM event_usage
JOIN crm_customers ON ltrim(utility_account_number, '0') = ltrim(utility_account_id, '0')
