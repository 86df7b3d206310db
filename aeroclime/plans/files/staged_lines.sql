-- Cells are split at every comma: quoted cells are beyond this statement.
SELECT file_name, line_number, line,
       list_transform(string_split(line, ','), lambda cell: trim(cell, ' ' || chr(9))) AS cells
FROM (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT file_name, regexp_split_to_array(file_text, '\r?\n') AS lines FROM staged_files)
)
