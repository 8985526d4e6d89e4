-- uses: lodging_cohort, yearly_kpis, enterprise_profile
SELECT fiscal_year, ['postcode', 'zone', NULL, 'all'][grouping(zone, postcode) + 1] AS area_level,
    coalesce(postcode, zone, 'all') AS area, count(*) AS company_count, count(revenue) AS with_revenue,
    count(*) FILTER (net_result < 0) AS loss_makers, count(*) FILTER (equity < 0) AS negative_equity,
    coalesce(sum(revenue), 0)::DECIMAL(30, 2) AS total_revenue,
    coalesce(sum(net_result), 0)::DECIMAL(30, 2) AS total_net_result,
    median(roe_pct) FILTER (equity > 0) AS median_roe_pct
FROM (
    SELECT k.*, if(regexp_full_match(zipcode, '[0-9]{4}'), zipcode, 'unknown') AS postcode,
        if(postcode = 'unknown', postcode, postcode[1]) AS zone
    FROM yearly_kpis k
    JOIN lodging_cohort USING (enterprise_number)
    JOIN enterprise_profile USING (enterprise_number))
GROUP BY fiscal_year, ROLLUP (zone, postcode)
