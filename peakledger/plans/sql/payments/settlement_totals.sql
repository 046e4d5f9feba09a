SELECT
    coalesce(fsum(total_incentive_usd), 0) AS total_settlement_usd,
    coalesce(sum(negative_cases), 0)::BIGINT AS negative_cases
FROM settlement_by_partner
