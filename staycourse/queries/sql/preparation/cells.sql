-- Every cell of a table as text.
SELECT column_name, cell.text AS text, cell.kind AS kind
FROM (
    UNPIVOT (SELECT {'text': COLUMNS(*)::VARCHAR, 'kind': typeof(COLUMNS(*))} FROM $rows)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
)
