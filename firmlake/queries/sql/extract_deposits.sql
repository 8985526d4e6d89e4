-- uses: listed_deposits, current_responses
SELECT * EXCLUDE (payload_id, fetched_at) FROM listed_deposits SEMI JOIN current_responses USING (payload_id)
