WITH marks AS (
    SELECT DISTINCT * FROM pdf_layout WHERE table_no IS NOT NULL AND x0 + y0 + x1 + y1 IS NOT NULL
), bands AS (
    SELECT *, lead(low) OVER rules AS high, (row_number() OVER rules - 1)::INT AS band_no
    FROM (
        SELECT DISTINCT doc_id, page_no, table_no, mark_kind, if(mark_kind = 'hrule', y0, x0) AS low
        FROM marks WHERE mark_kind IN ('hrule', 'vrule')
    )
    WINDOW rules AS (PARTITION BY doc_id, page_no, table_no, mark_kind ORDER BY low)
    QUALIFY high IS NOT NULL
)
SELECT r.doc_id, r.page_no, r.table_no, r.band_no AS row_no, c.band_no AS col_no,
    coalesce(string_agg(word, ' ' ORDER BY y0, x0, word), '') AS cell_text
FROM (FROM bands WHERE mark_kind = 'hrule') r
JOIN (FROM bands WHERE mark_kind = 'vrule') c USING (doc_id, page_no, table_no)
LEFT JOIN (FROM marks WHERE mark_kind = 'word') w
    ON w.doc_id = r.doc_id AND w.page_no = r.page_no AND w.table_no = r.table_no
    AND (y0 + y1) / 2 >= r.low AND (y0 + y1) / 2 < r.high AND (x0 + x1) / 2 >= c.low AND (x0 + x1) / 2 < c.high
GROUP BY ALL
