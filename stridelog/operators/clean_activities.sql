-- Reference SQL (DuckDB) for the clean activity table, over the view
-- activity_rows.  It restates the cleaning rules independently of the Spark
-- code: measure parsing, start-time reading, categories, speed units, gear.
WITH src AS (
    SELECT *,
        regexp_replace(started, '^\s+|\s+$', '', 'g') AS st_trim,
        string_split_regex(regexp_replace(regexp_replace(lower(started), '[^a-z0-9\s:]', '', 'g'),
                                          '^\s+|\s+$', '', 'g'), '\s+') AS tok
    FROM activity_rows
),
dated AS (
    SELECT *,
        CASE
            WHEN len(tok) >= 3 AND regexp_full_match(tok[1], '[0-9]+') AND regexp_full_match(tok[3], '[0-9]+') THEN
                try_strptime(printf('%04d-%02d-%02d 12:00:00', TRY_CAST(tok[3] AS INTEGER),
                    CASE substr(tok[2], 1, 3)
                        WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mrt' THEN 3 WHEN 'apr' THEN 4
                        WHEN 'mei' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
                        WHEN 'sep' THEN 9 WHEN 'okt' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12
                        ELSE 1 END,
                    TRY_CAST(tok[1] AS INTEGER)), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(st_trim, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN
                try_strptime(st_trim || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(st_trim, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN
                try_strptime(replace(st_trim, 'T', ' '), '%Y-%m-%d %H:%M:%S')
        END AS started_at
    FROM src
),
parsed AS (
    SELECT athlete_id, started_at, name, activity_type, gear AS gear_text,
        coalesce(CASE WHEN regexp_full_match(d_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(d_t AS DOUBLE)) THEN TRY_CAST(d_t AS DOUBLE) END, 0) AS distance_km,
        coalesce(CASE WHEN regexp_full_match(e_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(e_t AS DOUBLE)) THEN TRY_CAST(e_t AS DOUBLE) END, 0) AS elevation_m,
        coalesce(CASE WHEN regexp_full_match(m_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(m_t AS DOUBLE)) THEN TRY_CAST(m_t AS DOUBLE) END, 0) AS moving_s,
        coalesce(CASE WHEN regexp_full_match(s_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(s_t AS DOUBLE)) THEN TRY_CAST(s_t AS DOUBLE) END, 0) AS avg_speed,
        coalesce(CASE WHEN regexp_full_match(c_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(c_t AS DOUBLE)) THEN TRY_CAST(c_t AS DOUBLE) END, 0) AS calories,
        CASE WHEN regexp_full_match(h_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(h_t AS DOUBLE)) THEN TRY_CAST(h_t AS DOUBLE) END AS avg_hr,
        CASE WHEN regexp_full_match(w_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(w_t AS DOUBLE)) THEN TRY_CAST(w_t AS DOUBLE) END AS avg_watts,
        lower(regexp_replace(activity_type, '^\s+|\s+$', '', 'g')) AS t,
        lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS n
    FROM (
        SELECT *,
            regexp_replace(replace(distance, ',', '.'), '^\s+|\s+$', '', 'g') AS d_t,
            regexp_replace(replace(elevation, ',', '.'), '^\s+|\s+$', '', 'g') AS e_t,
            regexp_replace(replace(moving, ',', '.'), '^\s+|\s+$', '', 'g') AS m_t,
            regexp_replace(replace(speed, ',', '.'), '^\s+|\s+$', '', 'g') AS s_t,
            regexp_replace(replace(calories, ',', '.'), '^\s+|\s+$', '', 'g') AS c_t,
            regexp_replace(avg_hr, '^\s+|\s+$', '', 'g') AS h_t,
            regexp_replace(avg_watts, '^\s+|\s+$', '', 'g') AS w_t
        FROM dated
        WHERE started_at IS NOT NULL
    )
),
classified AS (
    SELECT *,
        CASE
            WHEN contains(t, 'train') OR contains(n, 'train') OR contains(t, 'padel') OR contains(t, 'tennis')
                 OR contains(t, 'squash') OR contains(t, 'work') OR contains(t, 'fit') THEN 'Padel'
            WHEN contains(t, 'fiets') OR contains(t, 'rit') OR contains(t, 'mtb') OR contains(t, 'mountainbike')
                 OR contains(t, 'ride') OR contains(t, 'cycle') OR contains(t, 'gravel') OR contains(t, 'velomobiel')
                 OR contains(t, 'e-bike') OR contains(n, 'fiets') OR contains(n, 'rit') OR contains(n, 'mtb')
                 OR contains(n, 'mountainbike') THEN 'Mountainbike'
            WHEN contains(t, 'wandel') OR contains(t, 'hike') OR contains(t, 'walk') THEN 'Wandelen'
            ELSE 'Overig'
        END AS category,
        avg(avg_speed) OVER (PARTITION BY athlete_id) < 10 AS converted,
        regexp_replace(CASE WHEN gear_text IS NULL OR gear_text IN ('nan', 'None') THEN '' ELSE gear_text END,
                       '^\s+|\s+$', '', 'g') AS g0
    FROM parsed
),
geared AS (
    SELECT *,
        CASE
            WHEN category = 'Mountainbike' AND started_at >= TIMESTAMP '2022-09-01 00:00:00' THEN 'Trek E-MTB'
            WHEN contains(lower(g0), 'proracer') AND NOT contains(lower(g0), 'merida') THEN ''
            WHEN contains(lower(g0), 'merida') THEN 'Trek E-MTB'
            ELSE g0
        END AS g1
    FROM classified
)
SELECT athlete_id, CAST(started_at AS TIMESTAMP) AS started_at, name, activity_type, distance_km, elevation_m,
    moving_s, CASE WHEN converted THEN avg_speed * 3.6 ELSE avg_speed END AS avg_speed_kmh, avg_hr, avg_watts,
    nullif(g1, '') AS gear, calories, category, CAST(year(started_at) AS INTEGER) AS year,
    CAST(dayofyear(started_at) AS INTEGER) AS day_of_year
FROM geared
