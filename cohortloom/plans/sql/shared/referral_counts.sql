-- uses: ancestors
SELECT root_id,
       CAST(count_if(depth = 1) AS INT) AS direct_refs,
       CAST(count_if(depth >= 2) AS INT) AS indirect_refs
FROM ancestors
GROUP BY ALL
