-- uses: form_lines
SELECT * FROM form_lines WHERE subj_age IS NOT NULL
