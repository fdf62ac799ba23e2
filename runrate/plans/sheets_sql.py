"""DuckDB SQL for the sheet reports.

DuckDB does not support Unicode decomposition, so reports that depend on slugs have no SQL
equivalent. They are tested against plain Python implementations instead.
"""

_VALUE_CTES = """
WITH filled AS (
    SELECT * FROM sheet_cells WHERE kind NOT IN ('error', 'blank') AND cell_value <> ''
)
"""

NONEMPTY_SHEETS = f"""{_VALUE_CTES}
SELECT sheet_id, book_id, sheet_name, max(row_no)::BIGINT - 1 AS row_count,
       row_count - count(DISTINCT row_no) FILTER (row_no > 1) AS blank_rows,
       max(col_no)::BIGINT AS column_count
FROM sheets JOIN filled USING (sheet_id)
GROUP BY sheet_id, book_id, sheet_name HAVING row_count > 0
"""

INFER_TYPES = f"""{_VALUE_CTES},
columns AS (
    SELECT sheet_id, col_no, count(*) FILTER (row_no > 1) AS value_count,
           list(DISTINCT kind) FILTER (row_no > 1) AS kinds,
           bool_and(try_cast(cell_value AS DOUBLE) % 1 = 0
                    AND try_cast(cell_value AS BIGINT) IS NOT NULL) FILTER (row_no > 1) AS whole
    FROM filled GROUP BY ALL
)
SELECT sheet_id, col_no,
       CASE WHEN kinds = ['number'] THEN if(whole, 'long', 'double')
            WHEN kinds = ['boolean'] THEN 'boolean'
            WHEN kinds = ['date'] THEN 'timestamp'
            WHEN value_count > 0 THEN 'string' END AS column_type,
       value_count
FROM columns
"""
