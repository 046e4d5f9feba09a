-- One edit leaves either the first or the last four digits of such an account untouched.
WITH unmatched AS (
    SELECT DISTINCT utility_account_id, unnest([left(utility_account_id, 4), right(utility_account_id, 4)]) AS piece
    FROM link_customers
    WHERE match_confidence = 'unmatched' AND regexp_full_match(utility_account_id, '\d{9,11}')
), holders AS (
    SELECT *, unnest([left(account, 4), right(account, 4)]) AS piece
    FROM customer_accounts
    WHERE regexp_full_match(account, '\d{9,11}')
), pairs AS (
    SELECT DISTINCT utility_account_id, customer_id, account AS customer_account
    FROM unmatched
    JOIN holders USING (piece)
    WHERE levenshtein(utility_account_id, account) = 1
)
SELECT *, count(*) OVER (PARTITION BY utility_account_id) AS candidates FROM pairs
