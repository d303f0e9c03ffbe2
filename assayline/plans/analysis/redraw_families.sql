-- uses: enrollments
WITH RECURSIVE links AS (
    SELECT barcode, upper(regexp_extract(comments, '(?i)redraw of (S\d{9})(\D|$)', 1)) AS named
    FROM enrollments WHERE named NOT IN ('', barcode)
), edges AS (
    SELECT barcode, named FROM links UNION SELECT named, barcode FROM links
), labels(barcode, family_id, link_distance) USING KEY (barcode) AS (
    SELECT DISTINCT barcode, barcode, 0 FROM edges
    UNION ALL
    SELECT named, min(sent.family_id), arg_min(sent.link_distance + 1, (sent.family_id, sent.link_distance))
    FROM labels sent JOIN edges USING (barcode) JOIN recurring.labels held ON held.barcode = named
    WHERE (sent.family_id, sent.link_distance + 1) < (held.family_id, held.link_distance)
    GROUP BY named
)
SELECT barcode, family_id, count(*) OVER (PARTITION BY family_id) AS family_size, link_distance FROM labels
