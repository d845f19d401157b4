-- The fact rows that have a date, with the Monday of their week.
SELECT *, date_trunc('week', delivery_date)::DATE AS week_start
FROM agent_productivity
WHERE delivery_date IS NOT NULL
