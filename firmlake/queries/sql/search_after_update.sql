-- uses: updated_enterprises, updated_denominations, updated_addresses
-- uses: updated_activities, updated_contacts
WITH enterprises AS (FROM updated_enterprises),
denominations AS (FROM updated_denominations),
addresses AS (FROM updated_addresses),
activities AS (FROM updated_activities),
contacts AS (FROM updated_contacts)
FROM ({search_enterprises})
