-- uses: filing_kpis
WITH stages AS (
    SELECT *, unnest(['revenue', 'gross_margin', 'net_result']) AS stage,
        unnest([coalesce(revenue, account_9906), gross_margin, net_result]) AS amount
    FROM (
        SELECT DISTINCT ON (enterprise_number) * FROM filing_kpis
        ORDER BY fiscal_year <> 2024, fiscal_year DESC, reference))
SELECT enterprise_number, fiscal_year, reference, stage, amount, abs(amount) / max(abs(amount)) OVER company AS share,
    stage = 'revenue' AND revenue IS NULL AND amount IS NOT NULL AS from_fallback
FROM stages
WINDOW company AS (PARTITION BY enterprise_number)
QUALIFY max(abs(amount)) OVER company > 0
