-- Every landed dump line, untouched.
SELECT line_id, value FROM dump_lines
