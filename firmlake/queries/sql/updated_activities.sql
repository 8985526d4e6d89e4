-- uses: clean_activities, delivered_records
FROM clean_activities
ANTI JOIN delivered_records ON file_name = 'activity.csv' AND number = entity_number
UNION ALL BY NAME
SELECT line_no, number AS entity_number, f['NaceVersion'] AS nace_version, f['NaceCode'] AS nace_code,
    f['Classification'] AS classification, f['ActivityGroup'] AS activity_group
FROM delivered_records WHERE file_name = 'activity.csv'
