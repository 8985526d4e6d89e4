-- uses: listed_officers
SELECT enterprise_number, fetched_at AS scraped_at,
    list(struct_pack(officer_name, officer_role, since) ORDER BY position) AS officers
FROM listed_officers
GROUP BY enterprise_number, fetched_at, payload_id
QUALIFY row_number() OVER (PARTITION BY enterprise_number ORDER BY fetched_at, payload_id) = 1
