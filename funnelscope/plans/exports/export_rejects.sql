SELECT file_name, line_no, reason, line FROM judged_lines WHERE reason IS NOT NULL
