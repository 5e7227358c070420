-- Campaigns with the name of their period.
SELECT cmp_id, campaign.name AS campaign_name, discount, campaign.start_date, campaign.end_date,
       code.name AS period_name
FROM campaign
JOIN lookup_code code ON code.kind = 'period' AND code.code_id = campaign.period_id
ORDER BY cmp_id
