-- uses: whole_walks
SELECT customer_id, if(in_loop, NULL, reached) AS root_id,
       if(in_loop, NULL, steps) AS depth, in_loop
FROM (SELECT *, ifnull(list_contains(path, above), false) AS in_loop FROM whole_walks)
QUALIFY steps = max(steps) OVER (PARTITION BY customer_id)
