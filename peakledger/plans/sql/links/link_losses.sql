SELECT
    partner_name,
    count(*) AS signups,
    count(*) - count(customer_id) AS without_customer,
    count(*) - count(device_last_seen) AS without_device,
    count(*) - count(events_participated) AS without_usage
FROM signup_master
GROUP BY partner_name
