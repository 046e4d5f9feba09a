WITH signups AS (
    SELECT
        *,
        nullif(replace(regexp_replace(utility_account_id, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '.0', ''), '') AS account
    FROM clean_portal_signups
), forms AS (
    SELECT
        account,
        unnest([1, 2, 3]) AS tier,
        unnest([
            account,
            if(regexp_full_match(account, '\d{1,9}'), lpad(account, 10, '0'), account),
            if(ltrim(account, '0') = '', '0', ltrim(account, '0'))
        ]) AS form
    FROM (SELECT account FROM signups UNION SELECT account FROM customer_accounts)
), best AS (
    SELECT mine.account, mine.tier, c.customer_id, c.account AS customer_account
    FROM forms mine
    JOIN forms theirs USING (tier, form)
    JOIN customer_accounts c ON c.account = theirs.account
    WHERE tier = 1 OR form <> theirs.account
    QUALIFY row_number() OVER (PARTITION BY mine.account ORDER BY mine.tier, c.customer_id) = 1
)
SELECT
    device_serial,
    partner_name,
    customer_email,
    account AS utility_account_id,
    utility_zone,
    iso_market,
    thermostat_model,
    enrollment_date,
    enrollment_status,
    customer_id,
    CASE WHEN tier = 1 THEN 'exact' WHEN tier > 1 THEN 'padded_zero_fix' ELSE 'unmatched' END AS match_confidence,
    coalesce(customer_account, account) AS link_account_id
FROM signups
LEFT JOIN best USING (account)
