-- Each line once, split into its fields; empty fields are null, and so is a malformed line's list.
SELECT
    batch_id,
    line_no,
    line_text,
    CASE WHEN regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') THEN [
        nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)
    ] END AS fields,
    [
        if(regexp_full_match(field, '-?[0-9]+'), try_cast(field AS BIGINT), NULL)
        FOR field IN fields
    ] AS integers,
    [
        if(
            regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)),
            try_cast(field AS DOUBLE),
            NULL
        )
        FOR field IN fields
    ] AS doubles,
    [
        if(
            regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND field >= '0001',
            try_cast(field AS DATE),
            NULL
        )
        FOR field IN fields
    ] AS dates
FROM (SELECT DISTINCT * FROM load_lines)
