-- uses: best_address
WITH pieces AS (
    SELECT entity_number, type_of_address,
        nullif(trim(COLUMNS(* EXCLUDE (entity_number, type_of_address)), E' \t\r\n'), '')
    FROM best_address),
halves AS (
    SELECT *, coalesce(street_fr, street_nl) AS street, coalesce(municipality_fr, municipality_nl) AS city,
        nullif(concat_ws(' ', street, house_number, 'bte ' || box), '') AS door,
        nullif(concat_ws(' ', zipcode, city), '') AS town
    FROM pieces)
SELECT entity_number, type_of_address, coalesce(door || ', ' || town, door, town, 'N/A') AS postal_line,
    concat_ws(' ', street, house_number, zipcode, city) AS compact_line
FROM halves
