SELECT
    recipient_id,
    address,
    regexp_full_match(address, '\w[\w.%+-]*@[[:alnum:].-]+\.[[:alpha:]|]+[[:alpha:]]') AS is_valid
FROM report_recipients
