-- uses: listed_filings, current_responses
SELECT * EXCLUDE (payload_id, fetched_at) FROM listed_filings SEMI JOIN current_responses USING (payload_id)
