WITH mentions AS (
    SELECT 'crm' AS source, utility_account_number AS account_text, customer_id FROM crm_customers
    UNION ALL SELECT 'portal', utility_account_id, NULL FROM clean_portal_signups
    UNION ALL SELECT 'reads', utility_account_id, NULL FROM meter_reads
    UNION ALL SELECT 'history', utility_account_id, NULL FROM meter_history
), keyed AS (
    SELECT
        *,
        replace(regexp_replace(account_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '.0', '') AS tidied,
        coalesce(nullif(ltrim(tidied, '0'), ''), '0') AS account_key
    FROM mentions
    WHERE tidied <> ''
), accounts AS (
    SELECT
        account_key,
        count(DISTINCT account_text) AS spellings,
        bool_or(source = 'portal') AS in_portal,
        bool_or(source = 'reads') AS in_reads,
        bool_or(source = 'history') AS in_history,
        count(*) FILTER (source = 'crm') AS customers,
        min(customer_id) AS customer_id
    FROM keyed
    GROUP BY account_key
)
SELECT *
FROM (SELECT source, account_text, account_key, count(*) AS source_rows FROM keyed GROUP BY ALL)
JOIN accounts USING (account_key)
