-- The records of the enclosing statement's table lines, each with the list of its unquoted fields.
SELECT file_name, line_no,
       [CASE WHEN field LIKE ',"%"' THEN replace(field[3:-2], '""', '"') ELSE field[2:] END
        FOR field IN regexp_extract_all(
            ',' || regexp_replace(raw_line, '\r$', ''), ',("([^"]|"")*"|[^,]*)')] AS fields
FROM lines
WHERE line_no > 1 AND regexp_matches(raw_line, '\S')
