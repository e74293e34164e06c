SELECT column_name,
       regexp_matches(lower(column_name), '(^|_)(name|firstname|lastname|fullname|surname|email|e_mail|phone|mobile'
           || '|address|ipaddress|street|postcode|post_code|zip|dob|date_of_birth|birthdate|birth_date|ssn|nin)(_|$)')
           AS name_hit,
       count(*) FILTER (kind = 'VARCHAR' AND regexp_matches(text, '[^@\s\v]@[^@\s\v]+\.[A-Za-z]{2}')) AS email_cells,
       count(*) FILTER (kind = 'VARCHAR' AND regexp_full_match(text, '\+?\d[\d\s\v().-]{8,}\d')) AS phone_cells,
       name_hit OR email_cells + phone_cells > 0 AS flagged
FROM cells($rows)
GROUP BY column_name
