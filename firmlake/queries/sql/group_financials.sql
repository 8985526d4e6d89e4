-- uses: ultimate_parents, yearly_kpis
WITH members AS (
    SELECT enterprise_number, ultimate_parent FROM ultimate_parents WHERE NOT is_circular
    UNION
    SELECT ultimate_parent, ultimate_parent FROM ultimate_parents WHERE NOT is_circular),
sized AS (SELECT *, count(*) OVER (PARTITION BY ultimate_parent) AS member_count FROM members)
SELECT ultimate_parent, fiscal_year, member_count, count(*) AS filing_members, count(revenue) AS with_revenue,
    count(*) FILTER (net_result < 0) AS loss_makers,
    coalesce(sum(revenue), 0) AS total_revenue, coalesce(sum(net_result), 0) AS total_net_result,
    coalesce(sum(equity), 0) AS total_equity, coalesce(sum(financial_debt), 0) AS total_financial_debt
FROM sized JOIN yearly_kpis USING (enterprise_number)
GROUP BY ultimate_parent, fiscal_year, member_count
