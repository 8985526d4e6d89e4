-- uses: filing_paths, filing_maps, read_filings
SELECT file_path,
    CASE
        WHEN reference IS NULL THEN ['stray_path']
        WHEN t IS NULL THEN ['unreadable']
        ELSE [problem FOR problem IN [
            if(len([line FOR line IN regexp_split_to_array(f.body, '\r?\n') IF line <> '']) > entries,
                'broken_line', NULL),
            if(entries > cardinality(t), 'repeated_key', NULL),
            if(has_text_amount, 'text_amount', NULL),
            if(len(amounts) = 0, 'no_amounts', NULL),
            if(regexp_replace(t['Entity number'], '[. \t\r\n]', '', 'g') <> enterprise_number, 'wrong_number', NULL),
            if(t['Accounting period end date'][:4] <> split_part(file_path, '/', 2), 'wrong_year', NULL),
            if(abs(a['20/58'] - a['10/49']) > 1, 'unbalanced', NULL),
            if(abs(a['9906'] - a['9905'] - coalesce(a['14P'], 0)) > 1, 'carry_forward', NULL)
        ] IF problem IS NOT NULL]
    END AS problems,
    len(problems) = 0 AS is_clean
FROM filing_files f
LEFT JOIN filing_paths USING (file_path)
LEFT JOIN filing_maps USING (enterprise_number, fiscal_year, reference)
LEFT JOIN (SELECT enterprise_number, fiscal_year, reference, count(*) AS entries FROM read_filings GROUP BY ALL)
    USING (enterprise_number, fiscal_year, reference)
