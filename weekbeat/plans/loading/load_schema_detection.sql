WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY batch_id) AS batch_lines
    FROM (${line_fields})
    WHERE line_text <> '' AND fields IS NOT NULL
),
cells AS (
    SELECT
        batch_id,
        batch_lines,
        generate_subscripts(fields, 1)::INT AS field_no,
        unnest(fields) AS as_text,
        unnest(integers) AS as_integer,
        unnest(doubles) AS as_double,
        unnest(dates) AS as_date
    FROM lines
)
SELECT
    batch_id,
    field_no,
    CASE count(as_text)
        WHEN 0 THEN 'string'
        WHEN count(as_integer) THEN 'bigint'
        WHEN count(as_double) THEN 'double'
        WHEN count(as_date) THEN 'date'
        ELSE 'string'
    END AS detected_type,
    count(as_text) < max(batch_lines) AS is_nullable,
    count(as_text) AS value_count
FROM cells
GROUP BY batch_id, field_no
