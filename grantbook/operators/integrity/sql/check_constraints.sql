-- Every constraint broken by the journal's direct row loads.
WITH people AS (
    SELECT DISTINCT * FROM requests WHERE operation = 'insert_employee'
), grants AS (
    SELECT DISTINCT * FROM requests WHERE operation = 'insert_grant'
), checks AS (
    SELECT request_id, 'employees' AS table_name, unnest([
        {c: 'first_name', v: 'NOT_NULL', broken: coalesce(first_name, '') = ''},
        {c: 'last_name', v: 'NOT_NULL', broken: coalesce(last_name, '') = ''},
        {c: 'first_name', v: 'VALUE_TOO_LARGE', broken: length(first_name) > 50},
        {c: 'last_name', v: 'VALUE_TOO_LARGE', broken: length(last_name) > 50},
        {c: 'employee_id', v: 'DUPLICATE_KEY', broken: employee_id IN (
            SELECT employee_id FROM employees
            UNION SELECT employee_id FROM people GROUP BY ALL HAVING count(*) > 1)}
    ]) AS test
    FROM people
    UNION ALL
    SELECT request_id, 'resource_access', unnest([
        {c: 'resource_id', v: 'NOT_NULL', broken: resource_id IS NULL},
        {c: 'employee_id', v: 'NOT_NULL', broken: employee_id IS NULL},
        {c: 'actor_id', v: 'NOT_NULL', broken: actor_id IS NULL},
        {c: 'flag', v: 'VALUE_TOO_LARGE', broken: flag NOT BETWEEN -9 AND 9},
        {c: 'access_id', v: 'DUPLICATE_KEY', broken: access_id IN (
            SELECT access_id FROM resource_access
            UNION SELECT access_id FROM grants GROUP BY ALL HAVING count(*) > 1)}
    ])
    FROM grants
)
SELECT request_id, table_name, test.c AS column_name, test.v AS violation
FROM checks
WHERE test.broken
