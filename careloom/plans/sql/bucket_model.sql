-- uses: lifetime_rows
WITH persons AS (
    SELECT table_name, content ->> 'person_id' AS person, count(*) AS own,
           person IS NOT NULL AND own > greatest(sum(count(*)) OVER (PARTITION BY table_name) // 32, 1) AS is_hot
    FROM lifetime_rows GROUP BY table_name, person
)
SELECT table_name, sum(own)::BIGINT AS row_count, sum(if(is_hot OR person IS NULL, own, 0))::BIGINT AS rows_apart,
       count(*) FILTER (is_hot) AS hot_persons
FROM persons GROUP BY table_name
