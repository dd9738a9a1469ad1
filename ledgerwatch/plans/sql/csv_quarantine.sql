-- uses: checked_lines
SELECT line_id, file_name, line_text, reason FROM checked_lines WHERE reason IS NOT NULL
