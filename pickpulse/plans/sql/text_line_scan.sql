-- Every stored line as written.
SELECT source_file, line_no, line FROM text_lines
