-- uses: listed_officers, current_responses
SELECT * EXCLUDE (payload_id, fetched_at) FROM listed_officers SEMI JOIN current_responses USING (payload_id)
