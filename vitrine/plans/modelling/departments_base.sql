SELECT departmentid AS department_id, departmentname AS department_name
FROM raw_departments
