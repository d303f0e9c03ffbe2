-- uses: form_lines
SELECT * FROM form_lines WHERE subj_age IS NULL AND sample_id IS NOT NULL
