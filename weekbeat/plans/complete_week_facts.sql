-- The fact rows of the weeks that were over on the default report date.
SELECT * FROM (${dated_facts}) WHERE delivery_date BETWEEN DATE '2024-10-14' AND DATE '2025-03-02'
