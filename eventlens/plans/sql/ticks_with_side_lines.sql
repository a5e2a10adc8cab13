-- Every tick with the side file's lines in line order.
SELECT tick_id, value, (SELECT list(line ORDER BY line_no) FROM side_file_lines) AS side_lines
FROM counter_ticks
