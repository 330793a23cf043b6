WITH unmatched AS (
    SELECT city_name, count(*) AS entries FROM ledger
    WHERE id_cidade IS NULL AND city_name <> '' GROUP BY ALL
),
nearest AS (
    -- DuckDB counts edits in bytes, so the typographic apostrophe is given a one-byte stand-in.
    SELECT city_name, id_membro, folded,
        levenshtein(replace(city_name, '’', '~'), replace(folded, '’', '~')) AS distance
    FROM unmatched JOIN members ON abs(length(city_name) - length(folded)) <= 2
    WHERE dimensao = 'cidade' AND distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY city_name)
)
SELECT city_name, entries, min(id_membro) AS id_cidade,
    arg_min(folded, id_membro) AS suggested_name, min(distance)::INT AS distance,
    count(id_membro) AS candidates
FROM unmatched LEFT JOIN nearest USING (city_name) GROUP BY ALL
