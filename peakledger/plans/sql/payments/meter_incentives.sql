SELECT
    utility_account_id,
    meter_id,
    event_id,
    total_cbl_kwh / 2 AS cbl_kw,
    total_actual_kwh / 2 AS actual_kw,
    total_reduction_kwh / 2 AS reduction_kw,
    responded_flag,
    coalesce(total_reduction_kwh < 0, false) AS negative_reduction,
    if(negative_reduction, 0, reduction_kw) * (SELECT favg(capacity_rate_per_kw) FROM crm_programs) AS incentive_usd
FROM meter_performance
