WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY file_name, column_name) > 1 AS clashes
    FROM (
        SELECT file_name, unnest(raw_names) AS raw_header, unnest(names) AS column_name,
            CAST(generate_subscripts(names, 1) AS INT) AS place
        FROM headers
    )
    WHERE raw_header <> ''
)
SELECT raw_header, column_name, count(DISTINCT file_name) AS n_files,
    min(place) AS min_position, max(place) AS max_position,
    count(DISTINCT file_name) FILTER (clashes) AS n_clashes
FROM cells GROUP BY ALL
