WITH cells AS (
    SELECT DISTINCT * FROM pdf_cells QUALIFY max(col_no) OVER (PARTITION BY doc_id, table_no) <> 12
), headings AS (
    SELECT doc_id, table_no, cell_text AS heading, min(col_no) AS col_no
    FROM cells WHERE row_no = 0 AND cell_text <> '' GROUP BY ALL
)
SELECT doc_id, table_no, row_no, heading, nullif(cell_text, '') AS cell_value
FROM (SELECT DISTINCT doc_id, table_no, row_no FROM cells WHERE row_no > 0)
JOIN headings USING (doc_id, table_no)
LEFT JOIN cells USING (doc_id, table_no, row_no, col_no)
