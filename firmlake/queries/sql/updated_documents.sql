-- uses: enterprise_documents
-- uses: updated_enterprises, updated_denominations, updated_addresses
-- uses: updated_activities, updated_contacts
WITH enterprises AS (FROM updated_enterprises),
denominations AS (FROM updated_denominations),
addresses AS (FROM updated_addresses),
activities AS (FROM updated_activities),
contacts AS (FROM updated_contacts)
SELECT rebuilt.*,
    CASE WHEN earlier.enterprise_number IS NULL THEN 'inserted'
        WHEN rebuilt IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS outcome
FROM ({enterprise_documents}) rebuilt
LEFT JOIN enterprise_documents earlier ON earlier.enterprise_number = rebuilt.enterprise_number
