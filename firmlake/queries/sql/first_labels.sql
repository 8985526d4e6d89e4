SELECT DISTINCT ON (category, code) category, code, description
FROM code_labels
WHERE lang IN ('FR', '1')
ORDER BY line_no
