SELECT column_name, lower(spelling) AS lower_value, count(DISTINCT spelling) AS spellings
FROM raw_objects UNPIVOT (spelling FOR column_name IN (department, classification, culture, medium))
GROUP BY ALL
HAVING count(DISTINCT spelling) > 1
