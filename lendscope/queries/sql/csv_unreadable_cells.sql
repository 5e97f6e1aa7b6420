WITH $csv_cells
SELECT file_name, line_no, column_name, cell AS cell_text, line_text FROM named_cells WHERE unreadable
