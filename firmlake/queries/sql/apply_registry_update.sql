-- uses: company_directory
-- uses: updated_enterprises, updated_establishments, updated_denominations
-- uses: updated_addresses, updated_activities, updated_contacts
WITH enterprises AS (FROM updated_enterprises),
establishments AS (FROM updated_establishments),
denominations AS (FROM updated_denominations),
addresses AS (FROM updated_addresses),
activities AS (FROM updated_activities),
contacts AS (FROM updated_contacts)
SELECT rebuilt.*,
    CASE WHEN earlier.enterprise_number IS NULL THEN 'inserted'
        WHEN rebuilt IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ({company_directory}) rebuilt
LEFT JOIN company_directory earlier ON earlier.enterprise_number = rebuilt.enterprise_number
