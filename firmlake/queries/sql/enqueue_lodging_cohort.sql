-- uses: acquisition_state, lodging_cohort
SELECT *, NULL AS primary_name, NULL AS nace_codes, false AS inserted FROM acquisition_state
UNION ALL
SELECT enterprise_number, 'pending', 0, NULL, TIMESTAMPTZ '2027-01-01 06:00:00+00', primary_name, nace_codes, true
FROM lodging_cohort ANTI JOIN acquisition_state USING (enterprise_number)
