-- Everything that each player id reaches through near-equal profiles.
-- DuckDB's edit distance counts bytes, so one edit is spelt out here over code points.
-- uses: dated_squads
WITH RECURSIVE profiles AS (
    SELECT DISTINCT player_id, born, nullif(nationality, '') AS nationality,
        string_split(nullif(regexp_replace(trim(lower(display_name), ' '), ' +', ' ', 'g'), ''), '') AS letters
    FROM dated_squads
    WHERE player_id IS NOT NULL
),
links AS (
    SELECT DISTINCT one, other FROM (
        SELECT a.player_id AS one, b.player_id AS other, a.letters AS x, b.letters AS y,
            unnest(range(1, greatest(len(a.letters), len(b.letters)) + 1)) AS i
        FROM profiles AS a JOIN profiles AS b USING (born, nationality)
        WHERE a.player_id <> b.player_id
    )
    WHERE x[:i - 1] = y[:i - 1] AND (x[i + 1:] = y[i + 1:] OR x[i:] = y[i + 1:] OR x[i + 1:] = y[i:])
),
reach(player_id, alias) AS (
    SELECT player_id, player_id FROM profiles
    UNION
    SELECT player_id, other FROM reach JOIN links ON one = alias
)
SELECT player_id, min(alias) AS person_id, count(*) AS id_count FROM reach GROUP BY player_id
