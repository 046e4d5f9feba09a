WITH pairs AS (
    SELECT s.*, lower(regexp_replace(e.status, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS word
    FROM link_customers s
    JOIN latest_enrollment e USING (customer_id)
)
SELECT
    partner_name,
    enrollment_status AS portal_status,
    CASE WHEN word = 'enrolled' THEN 'active' WHEN word IN ('pending', 'suspended') THEN 'inactive' ELSE word END
        AS crm_status,
    count(*) AS signups,
    count(DISTINCT customer_id) AS customers,
    coalesce(portal_status <> crm_status, false) AS is_conflict
FROM pairs
GROUP BY 1, 2, 3
