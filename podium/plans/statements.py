"""DuckDB SQL stating what the warehouse queries return.

Each constant computes one query's full result from the input tables
(`landing_pages`, `bronze_pages`, `code_labels`, registered as views), with
DuckDB's JSON functions instead of Spark's variant, so the tests can check the
Spark jobs against an independent statement of the same rules.  Build-time
stamps (crt_ts, upd_ts) are not reproducible, so queries that return them
have no entry here; their other columns are checked by the tests.
"""

from __future__ import annotations

# Text written for a NULL part when hashing surrogate keys.
NULL_TOKEN = "_dbt_utils_surrogate_key_null_"


def _int(x: str) -> str:
    """Lenient integer: spaces trimmed, decimal or exponent form, half away from zero."""
    return f"TRY_CAST(TRY_CAST(trim({x}, ' ') AS DECIMAL(38,0)) AS BIGINT)"


def _flag(x: str) -> str:
    """Lenient boolean from text."""
    t = f"lower(trim({x}, ' '))"
    return (f"CASE WHEN {t} IN ('true','t','yes','y','on','1') THEN true "
            f"WHEN {t} IN ('false','f','no','n','off','0') THEN false END")


def _sk(x: str) -> str:
    return f"md5(coalesce(CAST({x} AS VARCHAR), '{NULL_TOKEN}'))"


def _ck(p: str = "") -> str:
    return (f"CAST({p}year AS VARCHAR) || '|' || CAST({p}division AS VARCHAR) || '|' || "
            f"CAST({p}scaled AS VARCHAR) || '|' || CAST({p}region AS VARCHAR)")


def _e(path: str) -> str:
    return f"json_extract_string(entry, '$.{path}')"


def _s(path: str) -> str:
    return f"json_extract_string(score, '$.{path}')"


# Every entry of every stored page, with page context and the entry as JSON.
FLAT_CTE = f"""
pages AS (
  SELECT b.*, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc
  FROM bronze_pages b
),
flat AS (
  SELECT p.raw_page_sk, p.run_id, p.year, p.division, p.scaled, p.region, p.page,
         p.src_crt_ts, p.src_upd_ts, p.src_sys,
         CAST(e.key AS BIGINT) AS entry_position, e.value AS entry
  FROM pages p, json_each(json_extract(p.doc, '$.leaderboardRows')) e
  WHERE json_type(json_extract(p.doc, '$.leaderboardRows')) = 'ARRAY'
)"""

# Typed entry fields for every entry.
TYPED_CTE = FLAT_CTE + f""",
typed AS (
  SELECT
    {_ck()} AS competition_key,
    {_e('entrant.competitorId')} AS athlete_key,
    nullif({_e('entrant.affiliateId')}, 'None') AS affiliate_key,
    {_e('entrant.regionId')} AS region_key,
    {_e('entrant.countryOfOriginCode')} AS country_key,
    {_e('entrant.divisionId')} AS division_key,
    year AS competition_year, division AS competition_division,
    scaled AS competition_scaled, region AS competition_region, page AS source_page,
    {_e('entrant.competitorId')} AS competitor_id,
    trim({_e('entrant.competitorName')}, ' ') AS competitor_name,
    trim({_e('entrant.firstName')}, ' ') AS first_name,
    trim({_e('entrant.lastName')}, ' ') AS last_name,
    upper(trim({_e('entrant.gender')}, ' ')) AS gender,
    {_int(_e('entrant.age'))} AS age,
    trim({_e('entrant.height')}, ' ') AS height,
    trim({_e('entrant.weight')}, ' ') AS weight,
    nullif(trim({_e('entrant.status')}, ' '), '') AS status,
    {_e('entrant.teamCaptain')} AS team_captain,
    nullif(trim({_e('entrant.profilePicS3key')}, ' '), '') AS profile_pic_s3_key,
    nullif({_e('entrant.affiliateId')}, 'None') AS affiliate_id,
    nullif(trim({_e('entrant.affiliateName')}, ' '), '') AS affiliate_name,
    {_e('entrant.regionId')} AS region_id,
    trim({_e('entrant.regionName')}, ' ') AS region_name,
    {_e('entrant.countryOfOriginCode')} AS country_code,
    trim({_e('entrant.countryOfOriginName')}, ' ') AS country_name,
    {_e('entrant.divisionId')} AS entrant_division_id,
    {_int(_e('overallRank'))} AS overall_rank,
    {_int(_e('overallScore'))} AS overall_score,
    nullif(trim({_e('nextStage')}, ' '), '') AS next_stage,
    {_flag(_e('ui.countryChampion'))} AS is_country_champion,
    {_flag(_e('ui.highlight'))} AS is_highlighted,
    CASE WHEN json_type(json_extract(entry, '$.scores')) <> 'NULL'
         THEN CAST(json_extract(entry, '$.scores') AS VARCHAR) END AS scores_array,
    json_extract(entry, '$.entrant.competitorId') IS NOT NULL AS has_competitor_id,
    json_extract(entry, '$.entrant.regionId') IS NOT NULL AS has_region_id,
    json_extract(entry, '$.entrant.divisionId') IS NOT NULL AS has_division_id,
    src_crt_ts, src_upd_ts, src_sys, run_id, entry_position, year, division, scaled, region,
    page, entry
  FROM flat
)"""

# Latest entry per (competition_key, athlete_key).
ENTRIES_CTE = TYPED_CTE + """,
se AS (
  SELECT * FROM typed WHERE has_competitor_id
  QUALIFY row_number() OVER (PARTITION BY competition_key, athlete_key
    ORDER BY src_upd_ts DESC NULLS LAST, source_page ASC NULLS LAST, run_id ASC NULLS LAST,
             entry_position ASC NULLS LAST) = 1
)"""

# Latest score per (competition_key, athlete_key, workout_number), and the fact keys.
SCORES_CTE = ENTRIES_CTE + f""",
score_flat AS (
  SELECT t.*, CAST(s.key AS BIGINT) AS score_position, s.value AS score
  FROM typed t, json_each(json_extract(t.entry, '$.scores')) s
  WHERE t.has_competitor_id AND json_type(json_extract(t.entry, '$.scores')) = 'ARRAY'
),
ss AS (
  SELECT *,
    competition_key || '|' || {_s('ordinal')} AS workout_key,
    athlete_key || '|' || competition_key || '|' || {_s('ordinal')} AS athlete_workout_key,
    {_int(_s('ordinal'))} AS workout_number,
    {_int(_s('rank'))} AS workout_rank,
    {_s('score')} AS workout_score_raw,
    {_s('scoreDisplay')} AS workout_score_display,
    {_int(_s('time'))} AS time_seconds,
    nullif(trim({_s('judge')}, ' '), '') AS judge_name,
    {_flag(_s('valid'))} AS is_valid,
    {_flag(_s('video'))} AS has_video,
    {_s('scoreIdentifier')} AS score_identifier,
    nullif(trim({_s('judge_user_id')}, ' '), '') AS judge_user_id,
    nullif(trim({_s('heat')}, ' '), '') AS heat,
    nullif(trim({_s('lane')}, ' '), '') AS lane,
    nullif(trim({_s('affiliate')}, ' '), '') AS workout_affiliate_name,
    {_flag(_s('scaled'))} AS is_scaled_workout,
    nullif(trim({_s('breakdown')}, ' '), '') AS workout_breakdown,
    nullif(trim({_s('mobileScoreDisplay')}, ' '), '') AS mobile_score_display
  FROM score_flat
  QUALIFY row_number() OVER (PARTITION BY competition_key, athlete_key, {_int(_s('ordinal'))}
    ORDER BY src_upd_ts DESC NULLS LAST, source_page ASC NULLS LAST, run_id ASC NULLS LAST,
             entry_position ASC NULLS LAST, score_position ASC NULLS LAST) = 1
),
fact AS (
  SELECT {_sk('athlete_key')} AS athlete_sk, {_sk('competition_key')} AS competition_sk,
         {_sk('workout_key')} AS workout_sk, {_sk('athlete_workout_key')} AS athlete_workout_sk, *
  FROM ss
),
lb AS (
  SELECT md5(athlete_sk || '-' || competition_sk) AS leaderboard_sk, athlete_sk, competition_sk,
         overall_rank, overall_score
  FROM fact GROUP BY athlete_sk, competition_sk, overall_rank, overall_score
)"""

# Latest profile per athlete.
ATHLETE_CTE = """,
sa AS (
  SELECT * FROM typed WHERE has_competitor_id
  QUALIFY row_number() OVER (PARTITION BY athlete_key
    ORDER BY src_upd_ts DESC NULLS LAST, src_crt_ts DESC NULLS LAST, year DESC NULLS LAST,
             division ASC NULLS LAST, scaled ASC NULLS LAST, region ASC NULLS LAST,
             page ASC NULLS LAST, run_id ASC NULLS LAST, entry_position ASC NULLS LAST) = 1
)"""

COMPETITION_CTE = f""",
sc AS (
  SELECT {_ck()} AS competition_key, year AS competition_year, division AS competition_division,
         scaled AS competition_scaled, region AS competition_region, src_crt_ts, src_upd_ts, src_sys
  FROM bronze_pages WHERE year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY {_ck()}
    ORDER BY src_upd_ts DESC NULLS LAST, src_crt_ts DESC NULLS LAST, division ASC NULLS LAST,
             scaled ASC NULLS LAST, region ASC NULLS LAST, year ASC NULLS LAST, src_sys ASC NULLS LAST) = 1
),
dc AS (SELECT {_sk('competition_key')} AS competition_sk, * FROM sc)"""

LABEL_CTE = """,
lab AS (SELECT code_type, code, min(label) AS label FROM code_labels GROUP BY code_type, code)"""

CTX = "competition_year, competition_division, competition_scaled, competition_region"

SILVER_COMPETITION = "WITH " + COMPETITION_CTE.lstrip(",\n") + "\nSELECT * FROM sc"

SILVER_SCALED_TYPE = """
SELECT 'scaled|' || CAST(scaled AS VARCHAR) AS scaled_type_key, scaled AS scaled_id,
       src_crt_ts, src_upd_ts, src_sys
FROM bronze_pages WHERE scaled IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scaled
  ORDER BY src_upd_ts DESC NULLS LAST, src_crt_ts DESC NULLS LAST, src_sys ASC NULLS LAST) = 1
"""

SILVER_DIVISION = "WITH " + TYPED_CTE.lstrip() + f""",
codes AS (
  SELECT division AS division_id, src_crt_ts, src_upd_ts, src_sys FROM bronze_pages
  WHERE division IS NOT NULL
  UNION ALL
  SELECT {_int('entrant_division_id')}, src_crt_ts, src_upd_ts, src_sys FROM typed
  WHERE has_division_id
)
SELECT division_id, src_crt_ts, src_upd_ts, src_sys FROM codes WHERE division_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY division_id
  ORDER BY src_upd_ts DESC NULLS LAST, src_crt_ts DESC NULLS LAST, src_sys ASC NULLS LAST) = 1
"""

REGION_CTE = """,
sr AS (
  SELECT region_key, region_id, region_name, src_crt_ts, src_upd_ts, src_sys FROM typed
  WHERE has_region_id
  QUALIFY row_number() OVER (PARTITION BY region_key
    ORDER BY src_upd_ts DESC NULLS LAST, src_crt_ts DESC NULLS LAST, year DESC NULLS LAST,
             division ASC NULLS LAST, scaled ASC NULLS LAST, region ASC NULLS LAST,
             page ASC NULLS LAST, run_id ASC NULLS LAST, entry_position ASC NULLS LAST) = 1
)"""

SILVER_REGION = "WITH " + TYPED_CTE.lstrip() + REGION_CTE + "\nSELECT * FROM sr"

WORKOUT_CTE = f""",
sf AS (
  SELECT f.*, s.value AS score, CAST(s.key AS BIGINT) AS score_position
  FROM flat f, json_each(json_extract(f.entry, '$.scores')) s
  WHERE json_type(json_extract(f.entry, '$.scores')) = 'ARRAY'
),
w AS (
  SELECT {_ck()} AS competition_key, {_ck()} || '|' || {_s('ordinal')} AS workout_key,
    year AS competition_year, division AS competition_division, scaled AS competition_scaled,
    region AS competition_region, {_int(_s('ordinal'))} AS workout_number,
    src_crt_ts, src_upd_ts, src_sys, page, run_id, entry_position, score_position
  FROM sf
  WHERE json_extract(score, '$.ordinal') IS NOT NULL
    AND json_type(json_extract(score, '$.ordinal')) <> 'NULL'
),
sw AS (
SELECT competition_key, workout_key, {CTX}, workout_number, src_crt_ts, src_upd_ts, src_sys
FROM w
QUALIFY row_number() OVER (PARTITION BY workout_key
  ORDER BY src_upd_ts DESC NULLS LAST, src_crt_ts DESC NULLS LAST, competition_year ASC NULLS LAST,
           competition_division ASC NULLS LAST, competition_scaled ASC NULLS LAST,
           competition_region ASC NULLS LAST, workout_number ASC NULLS LAST, page ASC NULLS LAST,
           run_id ASC NULLS LAST, entry_position ASC NULLS LAST, score_position ASC NULLS LAST) = 1
)"""

SILVER_WORKOUT = "WITH " + FLAT_CTE.lstrip() + WORKOUT_CTE + "\nSELECT * FROM sw"

SILVER_ATHLETE = "WITH " + TYPED_CTE.lstrip() + ATHLETE_CTE + """
SELECT athlete_key, competitor_id, competitor_name, first_name, last_name, gender, age, height,
       weight, affiliate_id, affiliate_name, region_id, region_name, country_code, country_name,
       entrant_division_id, status AS athlete_status, team_captain, profile_pic_s3_key,
       src_crt_ts, src_upd_ts, src_sys
FROM sa
"""

SILVER_YEAR = "WITH " + ENTRIES_CTE.lstrip() + """
SELECT DISTINCT competition_year, make_date(CAST(competition_year AS INTEGER), 1, 1) AS calendar_date,
       src_crt_ts, src_upd_ts, src_sys
FROM se WHERE competition_year IS NOT NULL
"""

FLATTEN_ENTRIES = "WITH " + FLAT_CTE.lstrip() + """
SELECT raw_page_sk, run_id, year, division, scaled, region, page, src_upd_ts, entry_position,
       json_extract_string(entry, '$.entrant.competitorId') AS competitor_id,
       json_extract_string(entry, '$.overallRank') AS overall_rank_text,
       CASE WHEN json_type(json_extract(entry, '$.scores')) = 'ARRAY'
            THEN CAST(json_array_length(json_extract(entry, '$.scores')) AS BIGINT) END AS score_count
FROM flat
"""

ATHLETE_CONSISTENCY = "WITH " + SCORES_CTE.lstrip() + """
SELECT top_finishes, count(*) AS athletes FROM (
  SELECT athlete_key, count(*) AS top_finishes FROM fact
  WHERE athlete_key IS NOT NULL AND workout_rank <= 10 GROUP BY athlete_key)
GROUP BY top_finishes
"""

WORKOUT_RANK_SPREAD = "WITH " + SCORES_CTE.lstrip() + f"""
SELECT {CTX}, workout_number, min(workout_rank) AS min_rank, max(workout_rank) AS max_rank,
       max(workout_rank) - min(workout_rank) AS rank_spread, count(*) AS athletes
FROM fact WHERE workout_rank IS NOT NULL AND workout_number IS NOT NULL
GROUP BY {CTX}, workout_number
"""

DIVISION_WINNERS = "WITH " + SCORES_CTE.lstrip() + ATHLETE_CTE + COMPETITION_CTE + LABEL_CTE + f""",
da AS (SELECT {_sk('athlete_key')} AS athlete_sk, athlete_key, competitor_name FROM sa)
SELECT dc.competition_year, dc.competition_division, dc.competition_scaled, dc.competition_region,
       lab.label AS division_name, da.athlete_key, da.competitor_name, lb.overall_score
FROM lb
LEFT JOIN dc ON lb.competition_sk = dc.competition_sk
LEFT JOIN da ON lb.athlete_sk = da.athlete_sk
LEFT JOIN lab ON lab.code_type = 'division' AND lab.code = dc.competition_division
WHERE lb.overall_rank = 1
"""

DIVISION_COMPETITIVENESS = "WITH " + SCORES_CTE.lstrip() + COMPETITION_CTE + LABEL_CTE + """
SELECT dc.competition_year, dc.competition_division, dc.competition_scaled, dc.competition_region,
       any_value(lab.label) AS division_name, avg(lb.overall_rank) AS avg_rank,
       count(*) AS athletes
FROM lb
LEFT JOIN dc ON lb.competition_sk = dc.competition_sk
LEFT JOIN lab ON lab.code_type = 'division' AND lab.code = dc.competition_division
WHERE lb.overall_rank IS NOT NULL
GROUP BY dc.competition_year, dc.competition_division, dc.competition_scaled, dc.competition_region
"""

LABEL_CODES = "WITH " + COMPETITION_CTE.lstrip(",\n") + LABEL_CTE + """
SELECT dc.competition_key, dc.competition_division, dc.competition_scaled, dc.competition_region,
       d.label AS division_label, s.label AS scaled_label, r.label AS region_label
FROM dc
LEFT JOIN lab d ON d.code_type = 'division' AND d.code = dc.competition_division
LEFT JOIN lab s ON s.code_type = 'scaled' AND s.code = dc.competition_scaled
LEFT JOIN lab r ON r.code_type = 'region' AND r.code = dc.competition_region
"""

TOP_N_PER_SLICE = "WITH " + ENTRIES_CTE.lstrip() + f"""
SELECT competition_key, {CTX}, athlete_key, competitor_name, country_code, overall_rank, overall_score
FROM se WHERE athlete_key IS NOT NULL AND overall_rank <= 10
"""

_HISTORY = ENTRIES_CTE + f""",
sizes AS (SELECT competition_key AS ck, count(*) AS field_size FROM se GROUP BY competition_key),
hist AS (
  SELECT se.athlete_key, se.competition_key, {CTX}, overall_rank, overall_score, field_size,
         overall_rank / field_size AS percentile
  FROM se LEFT JOIN sizes ON se.competition_key IS NOT DISTINCT FROM sizes.ck
  WHERE se.athlete_key IS NOT NULL
)"""

ATHLETE_HISTORY = "WITH " + _HISTORY.lstrip() + "\nSELECT * FROM hist"

ATHLETE_RANK_CHANGE_YOY = "WITH " + _HISTORY.lstrip() + f"""
SELECT c.athlete_key, c.competition_division, c.competition_scaled, c.competition_region,
       c.competition_year, p.overall_rank AS prev_rank, c.overall_rank,
       p.percentile AS prev_percentile, c.percentile, c.percentile - p.percentile AS percentile_change
FROM hist c JOIN hist p
  ON c.athlete_key = p.athlete_key AND c.competition_division = p.competition_division
 AND c.competition_scaled = p.competition_scaled AND c.competition_region = p.competition_region
 AND c.competition_year = p.competition_year + 1
WHERE c.percentile IS NOT NULL AND p.percentile IS NOT NULL
  AND c.competition_year IS NOT NULL AND c.competition_division IS NOT NULL
  AND c.competition_scaled IS NOT NULL AND c.competition_region IS NOT NULL
"""

COUNTRY_PARTICIPATION = "WITH " + ENTRIES_CTE.lstrip() + """
SELECT competition_year, country_code, count(DISTINCT athlete_key) AS athletes, count(*) AS entries,
       min(overall_rank) AS best_rank
FROM se WHERE athlete_key IS NOT NULL GROUP BY competition_year, country_code
"""

AFFILIATE_SUMMARY = "WITH " + ENTRIES_CTE.lstrip() + """
SELECT competition_year, affiliate_id, count(DISTINCT athlete_key) AS athletes, count(*) AS entries,
       min(overall_rank) AS best_rank, count(*) FILTER (WHERE overall_rank <= 10) AS top10_entries
FROM se WHERE athlete_key IS NOT NULL AND affiliate_id IS NOT NULL
GROUP BY competition_year, affiliate_id
"""

JUDGE_ACTIVITY = "WITH " + SCORES_CTE.lstrip() + """
SELECT judge_name, count(*) AS scores, count(DISTINCT athlete_key) AS athletes,
       count(*) FILTER (WHERE has_video) AS with_video,
       count(*) FILTER (WHERE is_valid = false) AS invalid,
       count(*) FILTER (WHERE is_valid IS NULL) AS unknown_validity
FROM ss WHERE judge_name IS NOT NULL GROUP BY judge_name
"""

INVALID_SCORE_SHARE = "WITH " + SCORES_CTE.lstrip() + """
SELECT competition_key, workout_number, count(*) AS scores,
       count(*) FILTER (WHERE is_valid = false) AS invalid,
       count(*) FILTER (WHERE is_valid IS NULL) AS unknown,
       CAST(count(*) FILTER (WHERE is_valid = false) AS DOUBLE) / count(*) AS invalid_share
FROM ss GROUP BY competition_key, workout_number
"""

AGE_GROUP_DISTRIBUTION = "WITH " + ENTRIES_CTE.lstrip() + """
SELECT competition_key, CAST(floor(age / 5) * 5 AS BIGINT) AS age_band, count(*) AS athletes
FROM se WHERE athlete_key IS NOT NULL GROUP BY competition_key, CAST(floor(age / 5) * 5 AS BIGINT)
"""

SLICE_FIELD_SIZE = "WITH " + SCORES_CTE.lstrip() + COMPETITION_CTE + """,
e AS (SELECT competition_key AS ck, count(*) AS entries, max(overall_rank) AS max_rank
      FROM se GROUP BY competition_key),
s AS (SELECT competition_key AS ck, count(DISTINCT athlete_key) AS scored_athletes
      FROM ss WHERE athlete_key IS NOT NULL GROUP BY competition_key),
p AS (SELECT year, division, scaled, region, count(DISTINCT page) AS stored_pages
      FROM bronze_pages GROUP BY year, division, scaled, region)
SELECT sc.competition_key, coalesce(e.entries, 0) AS entries,
       coalesce(s.scored_athletes, 0) AS scored_athletes,
       coalesce(p.stored_pages, 0) AS stored_pages, e.max_rank
FROM sc
LEFT JOIN e ON sc.competition_key IS NOT DISTINCT FROM e.ck
LEFT JOIN s ON sc.competition_key IS NOT DISTINCT FROM s.ck
LEFT JOIN p ON sc.competition_year IS NOT DISTINCT FROM p.year
  AND sc.competition_division IS NOT DISTINCT FROM p.division
  AND sc.competition_scaled IS NOT DISTINCT FROM p.scaled
  AND sc.competition_region IS NOT DISTINCT FROM p.region
"""

MULTI_SLICE_ATHLETES = "WITH " + ENTRIES_CTE.lstrip() + """
SELECT athlete_key, competition_year, count(DISTINCT competition_key) AS slices,
       min(overall_rank) AS best_rank
FROM se WHERE athlete_key IS NOT NULL AND competition_key IS NOT NULL
GROUP BY athlete_key, competition_year HAVING count(DISTINCT competition_key) >= 2
"""

DIVISION_SWITCHERS = "WITH " + ENTRIES_CTE.lstrip() + f"""
SELECT competition_key, athlete_key, competition_division, {_int('entrant_division_id')} AS entrant_division
FROM se
WHERE athlete_key IS NOT NULL AND {_int('entrant_division_id')} IS NOT NULL
  AND {_int('entrant_division_id')} IS DISTINCT FROM competition_division
"""

COUNTRY_CHAMPIONS = "WITH " + ENTRIES_CTE.lstrip() + """
SELECT competition_key, country_code, athlete_key, competitor_name, overall_rank
FROM se WHERE is_country_champion AND athlete_key IS NOT NULL
"""

ATHLETE_WORKOUT_RANKS_WIDE = "WITH " + SCORES_CTE.lstrip() + """
SELECT competition_key, athlete_key,
       max(workout_rank) FILTER (WHERE workout_number = 1) AS rank_w1,
       max(workout_rank) FILTER (WHERE workout_number = 2) AS rank_w2,
       max(workout_rank) FILTER (WHERE workout_number = 3) AS rank_w3,
       max(workout_rank) FILTER (WHERE workout_number = 4) AS rank_w4,
       count(*) FILTER (WHERE workout_number BETWEEN 1 AND 4 AND workout_rank IS NOT NULL) AS workouts,
       min(overall_rank) AS overall_rank
FROM ss WHERE competition_key IS NOT NULL AND athlete_key IS NOT NULL AND workout_number IS NOT NULL
GROUP BY competition_key, athlete_key
"""

WORKOUT_LEADERS = "WITH " + SCORES_CTE.lstrip() + """
SELECT competition_key, workout_number, athlete_key, competitor_name, workout_rank,
       workout_score_display, is_valid
FROM ss WHERE competition_key IS NOT NULL AND athlete_key IS NOT NULL
  AND workout_number IS NOT NULL AND workout_rank <= 3
"""

NEXT_STAGE_ENTRIES = "WITH " + ENTRIES_CTE.lstrip() + """
SELECT competition_key, athlete_key, competitor_name, overall_rank, next_stage
FROM se WHERE next_stage IS NOT NULL AND athlete_key IS NOT NULL
"""

AFFILIATE_CHANGES = "WITH " + ENTRIES_CTE.lstrip() + """
SELECT athlete_key, count(DISTINCT affiliate_name) AS names,
       arg_min(affiliate_name, (src_upd_ts, competition_key)) AS first_name_seen,
       arg_min(affiliate_name, (epoch_us(TIMESTAMP '1970-01-01') - epoch_us(src_upd_ts), competition_key)) AS last_name_seen
FROM se WHERE athlete_key IS NOT NULL AND affiliate_name IS NOT NULL
GROUP BY athlete_key HAVING count(DISTINCT affiliate_name) >= 2
"""

_PAGE_SK = (f"md5(concat_ws('-', coalesce(CAST(year AS VARCHAR), '{NULL_TOKEN}'), "
            f"coalesce(CAST(division AS VARCHAR), '{NULL_TOKEN}'), "
            f"coalesce(CAST(scaled AS VARCHAR), '{NULL_TOKEN}'), "
            f"coalesce(CAST(region AS VARCHAR), '{NULL_TOKEN}'), "
            f"coalesce(CAST(page AS VARCHAR), '{NULL_TOKEN}')))")

LATE_PAGE_REPORT = f"""
WITH mark AS (SELECT coalesce(max(src_upd_ts), TIMESTAMP '1900-01-01') AS m FROM bronze_pages),
stored AS (SELECT raw_page_sk, max(src_upd_ts) AS stored_upd_ts FROM bronze_pages GROUP BY raw_page_sk),
late AS (SELECT l.*, {_PAGE_SK} AS raw_page_sk FROM landing_pages l, mark
         WHERE l.load_ts IS NULL OR l.load_ts <= mark.m)
SELECT run_id, year, division, scaled, region, page, load_ts,
       CASE WHEN load_ts IS NULL THEN 'null_load_ts' ELSE 'not_after_mark' END AS reason,
       stored_upd_ts,
       (load_ts IS NOT NULL AND (stored_upd_ts IS NULL OR load_ts > stored_upd_ts)) AS accepted_per_key
FROM late LEFT JOIN stored USING (raw_page_sk)
"""

BRONZE_GRAIN_CHECK = """
SELECT raw_page_sk, min({'year': year, 'division': division, 'scaled': scaled, 'region': region, 'page': page}).year AS year,
       min({'year': year, 'division': division, 'scaled': scaled, 'region': region, 'page': page}).division AS division,
       min({'year': year, 'division': division, 'scaled': scaled, 'region': region, 'page': page}).scaled AS scaled,
       min({'year': year, 'division': division, 'scaled': scaled, 'region': region, 'page': page}).region AS region,
       min({'year': year, 'division': division, 'scaled': scaled, 'region': region, 'page': page}).page AS page,
       count(*) AS copies, count(DISTINCT payload) AS distinct_payloads,
       count(DISTINCT (run_id, year, division, scaled, region, page, payload, src_crt_ts,
                       src_upd_ts, src_sys)) = 1 AS identical,
       max(src_upd_ts) AS latest_upd_ts
FROM bronze_pages GROUP BY raw_page_sk HAVING count(*) >= 2
"""

PAYLOAD_ENTRY_COUNTS = """
WITH p AS (SELECT b.*, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc
           FROM bronze_pages b),
r AS (SELECT p.*, CASE WHEN json_type(json_extract(doc, '$.leaderboardRows')) = 'ARRAY'
                       THEN json_extract(doc, '$.leaderboardRows') END AS arr FROM p)
SELECT raw_page_sk, year, division, scaled, region, page, src_upd_ts, doc IS NOT NULL AS valid_json,
       coalesce(CAST(json_array_length(arr) AS BIGINT), 0) AS entries,
       CAST(coalesce(
         (SELECT count(*) FROM json_each(arr) x WHERE json_extract(x.value, '$.entrant.competitorId') IS NOT NULL),
         0) AS BIGINT) AS entries_with_id,
       CAST(coalesce(
         (SELECT sum(CASE WHEN json_type(json_extract(x.value, '$.scores')) = 'ARRAY'
                          THEN json_array_length(json_extract(x.value, '$.scores')) ELSE 0 END)
          FROM json_each(arr) x), 0) AS BIGINT) AS scores
FROM r
"""

MOVED_ENTRIES_REPORT = "WITH " + FLAT_CTE.lstrip() + """,
f AS (SELECT year, division, scaled, region, page,
             json_extract_string(entry, '$.entrant.competitorId') AS competitor_id,
             json_extract_string(entry, '$.overallRank') AS rank_text FROM flat)
SELECT year, division, scaled, region, competitor_id, count(DISTINCT page) AS pages,
       min(page) AS min_page, max(page) AS max_page, count(DISTINCT rank_text) AS rank_values
FROM f WHERE competitor_id IS NOT NULL AND year IS NOT NULL AND division IS NOT NULL
  AND scaled IS NOT NULL AND region IS NOT NULL AND page IS NOT NULL
GROUP BY year, division, scaled, region, competitor_id HAVING count(DISTINCT page) >= 2
"""

SCORE_PARSE_FAILURES = "WITH " + FLAT_CTE.lstrip() + f""",
sf AS (
  SELECT s.value AS score FROM flat f, json_each(json_extract(f.entry, '$.scores')) s
  WHERE json_type(json_extract(f.entry, '$.scores')) = 'ARRAY'
),
cells AS (
  SELECT 'ordinal' AS field, {_s('ordinal')} AS raw, {_int(_s('ordinal'))} IS NOT NULL AS ok FROM sf
  UNION ALL SELECT 'rank', {_s('rank')}, {_int(_s('rank'))} IS NOT NULL FROM sf
  UNION ALL SELECT 'time', {_s('time')}, {_int(_s('time'))} IS NOT NULL FROM sf
  UNION ALL SELECT 'valid', {_s('valid')}, ({_flag(_s('valid'))}) IS NOT NULL FROM sf
  UNION ALL SELECT 'video', {_s('video')}, ({_flag(_s('video'))}) IS NOT NULL FROM sf
  UNION ALL SELECT 'scaled', {_s('scaled')}, ({_flag(_s('scaled'))}) IS NOT NULL FROM sf
)
SELECT field, raw AS raw_value, count(*) AS occurrences FROM cells
WHERE raw IS NOT NULL AND trim(raw, ' ') <> '' AND NOT ok
GROUP BY field, raw
"""

SLICE_PAGE_GAPS = """
WITH p AS (SELECT DISTINCT year, division, scaled, region, page FROM bronze_pages
           WHERE year IS NOT NULL AND division IS NOT NULL AND scaled IS NOT NULL
             AND region IS NOT NULL AND page IS NOT NULL),
l AS (SELECT *, coalesce(lag(page) OVER (PARTITION BY year, division, scaled, region ORDER BY page), 0) AS prev
      FROM p)
SELECT year, division, scaled, region, prev + 1 AS gap_start, page - 1 AS gap_end,
       page - prev - 1 AS missing
FROM l WHERE page - prev > 1
"""

STALE_TRAILING_PAGES = """
WITH d AS (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc
           FROM bronze_pages),
b AS (SELECT *, coalesce(CASE WHEN json_type(json_extract(doc, '$.leaderboardRows')) = 'ARRAY'
             THEN json_array_length(json_extract(doc, '$.leaderboardRows')) > 0 END, false) AS has_entries
           FROM d
           WHERE year IS NOT NULL AND division IS NOT NULL AND scaled IS NOT NULL
             AND region IS NOT NULL AND page IS NOT NULL),
last AS (SELECT year, division, scaled, region, max(page) AS last_page FROM b WHERE has_entries
         GROUP BY ALL),
k AS (SELECT *, count(*) OVER (PARTITION BY raw_page_sk) AS copies,
             max(src_upd_ts) OVER (PARTITION BY raw_page_sk) AS latest,
             bool_or(has_entries) OVER (PARTITION BY raw_page_sk) AS any_entries
      FROM b QUALIFY row_number() OVER (PARTITION BY raw_page_sk ORDER BY year, division, scaled, region, page) = 1)
SELECT raw_page_sk, year, division, scaled, region, page, copies, latest AS src_upd_ts
FROM k LEFT JOIN last USING (year, division, scaled, region)
WHERE NOT any_entries AND page > coalesce(last_page, 0)
"""

LANDING_VALIDATION = """
WITH l AS (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc FROM landing_pages)
SELECT run_id, year, division, scaled, region, page, load_ts, 'missing_load_ts' AS problem
FROM l WHERE load_ts IS NULL
UNION ALL
SELECT run_id, year, division, scaled, region, page, load_ts, 'missing_key_part' FROM l
WHERE year IS NULL OR division IS NULL OR scaled IS NULL OR region IS NULL OR page IS NULL
UNION ALL
SELECT run_id, year, division, scaled, region, page, load_ts, 'malformed_payload' FROM l
WHERE doc IS NULL
UNION ALL
SELECT run_id, year, division, scaled, region, page, load_ts, 'no_rows_array' FROM l
WHERE doc IS NOT NULL AND coalesce(json_type(json_extract(doc, '$.leaderboardRows')), 'NULL') <> 'ARRAY'
"""

NOT_NULL_VIOLATIONS = "WITH " + SCORES_CTE.lstrip() + """
SELECT 'silver_entries' AS model, 'competition_key' AS column_name,
       count(*) FILTER (WHERE competition_key IS NULL) AS failures FROM se
UNION ALL SELECT 'silver_entries', 'athlete_key', count(*) FILTER (WHERE athlete_key IS NULL) FROM se
UNION ALL SELECT 'silver_entries', 'competitor_id', count(*) FILTER (WHERE competitor_id IS NULL) FROM se
UNION ALL SELECT 'silver_scores', 'competition_key', count(*) FILTER (WHERE competition_key IS NULL) FROM ss
UNION ALL SELECT 'silver_scores', 'athlete_key', count(*) FILTER (WHERE athlete_key IS NULL) FROM ss
UNION ALL SELECT 'silver_scores', 'workout_key', count(*) FILTER (WHERE workout_key IS NULL) FROM ss
UNION ALL SELECT 'silver_scores', 'workout_number', count(*) FILTER (WHERE workout_number IS NULL) FROM ss
UNION ALL SELECT 'silver_scores', 'athlete_workout_key', count(*) FILTER (WHERE athlete_workout_key IS NULL) FROM ss
"""

LEADERBOARD_CONFLICTS = "WITH " + SCORES_CTE.lstrip() + """
SELECT athlete_sk, competition_sk, count(*) AS versions, min(overall_rank) AS min_rank,
       max(overall_rank) AS max_rank, min(overall_score) AS min_score, max(overall_score) AS max_score
FROM lb GROUP BY athlete_sk, competition_sk HAVING count(*) >= 2
"""

# Landed pages shaped as bronze rows (source system 'leaderboard_api').
SHAPED_LANDING = f"""
  SELECT {_PAGE_SK} AS raw_page_sk, run_id, year, division, scaled, region, page, payload,
         load_ts AS src_crt_ts, load_ts AS src_upd_ts, 'leaderboard_api' AS src_sys
  FROM landing_pages"""

# Stored pages after merging the latest landed copy of each page.
MERGED_CTE = f"""
batch AS (
  SELECT * FROM ({SHAPED_LANDING}) WHERE src_upd_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY raw_page_sk
    ORDER BY src_upd_ts DESC, run_id DESC, payload DESC) = 1
),
marks AS (SELECT raw_page_sk, max(src_upd_ts) AS m FROM bronze_pages GROUP BY raw_page_sk),
winners AS (
  SELECT b.* FROM batch b LEFT JOIN marks USING (raw_page_sk)
  WHERE marks.m IS NULL OR b.src_upd_ts > marks.m
),
merged AS (
  SELECT raw_page_sk, run_id, year, division, scaled, region, page, payload, src_crt_ts,
         src_upd_ts, src_sys
  FROM bronze_pages s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.raw_page_sk = s.raw_page_sk)
  UNION ALL
  SELECT * FROM winners
)"""

BRONZE_COLUMNS_NO_STAMPS = ("raw_page_sk, run_id, year, division, scaled, region, page, payload, "
                            "src_crt_ts, src_upd_ts, src_sys")

LEADERBOARD_MOVEMENT = "WITH " + MERGED_CTE.lstrip() + """,
old_se AS (WITH """ + ENTRIES_CTE.lstrip() + """ SELECT * FROM se),
new_se AS (WITH bronze_pages AS (SELECT * FROM merged), """ + ENTRIES_CTE.lstrip() + """ SELECT * FROM se),
o AS (SELECT competition_key, athlete_key, overall_rank AS old_rank FROM old_se
      WHERE competition_key IS NOT NULL AND athlete_key IS NOT NULL),
n AS (SELECT competition_key, athlete_key, overall_rank AS new_rank FROM new_se
      WHERE competition_key IS NOT NULL AND athlete_key IS NOT NULL)
SELECT coalesce(o.competition_key, n.competition_key) AS competition_key,
       coalesce(o.athlete_key, n.athlete_key) AS athlete_key, old_rank, new_rank,
       new_rank - old_rank AS rank_change
FROM o FULL OUTER JOIN n ON o.competition_key = n.competition_key AND o.athlete_key = n.athlete_key
WHERE old_rank IS DISTINCT FROM new_rank
"""

STREAM_FACT_REFRESH = "WITH " + MERGED_CTE.lstrip() + """,
f AS (WITH bronze_pages AS (SELECT * FROM merged), """ + SCORES_CTE.lstrip() + """ SELECT * FROM fact)
SELECT athlete_workout_sk, athlete_key, competition_key, workout_number, workout_rank, overall_rank,
       overall_score, source_page, src_upd_ts
FROM f
"""

STREAM_RUN_SUMMARY = """
WITH l AS (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc
           FROM landing_pages)
SELECT run_id, count(*) AS pages,
       count(DISTINCT {'y': year, 'd': division, 's': scaled, 'r': region, 'p': page}) AS distinct_pages,
       count(*) FILTER (WHERE doc IS NOT NULL) AS valid_payloads,
       CAST(coalesce(sum(CASE WHEN json_type(json_extract(doc, '$.leaderboardRows')) = 'ARRAY'
                         THEN json_array_length(json_extract(doc, '$.leaderboardRows')) ELSE 0 END), 0)
            AS BIGINT) AS entries,
       min(load_ts) AS first_load_ts, max(load_ts) AS last_load_ts
FROM l GROUP BY run_id
"""

STREAM_SLICE_ATHLETES = """
WITH l AS (SELECT *, CASE WHEN json_valid(payload) THEN CAST(payload AS JSON) END AS doc
           FROM landing_pages),
e AS (SELECT l.year, l.division, l.scaled, l.region, x.value AS entry
      FROM l, json_each(json_extract(l.doc, '$.leaderboardRows')) x
      WHERE json_type(json_extract(l.doc, '$.leaderboardRows')) = 'ARRAY'),
ids AS (SELECT year, division, scaled, region,
               json_extract_string(entry, '$.entrant.competitorId') AS competitor_id
        FROM e WHERE json_extract(entry, '$.entrant.competitorId') IS NOT NULL
          AND json_type(json_extract(entry, '$.entrant.competitorId')) <> 'NULL')
SELECT year, division, scaled, region, count(DISTINCT competitor_id) AS athletes,
       count(*) AS listings
FROM ids GROUP BY year, division, scaled, region
"""

FACT_STAR_VIEW = "WITH " + SCORES_CTE.lstrip() + ATHLETE_CTE + REGION_CTE + LABEL_CTE + f""",
da AS (SELECT {_sk('athlete_key')} AS athlete_sk, competitor_name, country_name FROM sa),
cal AS (SELECT CAST(DATE '2023-01-01' + INTERVAL (i) DAY AS DATE) AS calendar_date
        FROM range(2000) t(i))
SELECT f.athlete_workout_sk, f.competition_key, f.athlete_key, f.workout_number, f.workout_rank,
       da.competitor_name AS athlete_name, da.country_name AS athlete_country, sr.region_name,
       d.label AS division_name, s.label AS scaled_name, r.label AS region_label, cal.calendar_date
FROM fact f
LEFT JOIN da ON f.athlete_sk = da.athlete_sk
LEFT JOIN sr ON f.region_key = sr.region_key
LEFT JOIN lab d ON d.code_type = 'division' AND d.code = f.competition_division
LEFT JOIN lab s ON s.code_type = 'scaled' AND s.code = f.competition_scaled
LEFT JOIN lab r ON r.code_type = 'region' AND r.code = f.competition_region
LEFT JOIN cal ON cal.calendar_date = make_date(CAST(f.competition_year AS INTEGER), 1, 1)
"""

UNIQUE_VIOLATIONS = "WITH " + SCORES_CTE.lstrip() + ATHLETE_CTE + WORKOUT_CTE + """
SELECT 'silver_scores' AS model, 'athlete_workout_key' AS column_name, athlete_workout_key AS value,
       count(*) AS occurrences
FROM ss WHERE athlete_workout_key IS NOT NULL GROUP BY athlete_workout_key HAVING count(*) > 1
UNION ALL
SELECT 'silver_workout', 'workout_key', workout_key, count(*) FROM sw
WHERE workout_key IS NOT NULL GROUP BY workout_key HAVING count(*) > 1
UNION ALL
SELECT 'silver_athlete', 'athlete_key', athlete_key, count(*) FROM sa
WHERE athlete_key IS NOT NULL GROUP BY athlete_key HAVING count(*) > 1
UNION ALL
SELECT 'agg_leaderboard', 'leaderboard_sk', leaderboard_sk, count(*) FROM lb
WHERE leaderboard_sk IS NOT NULL GROUP BY leaderboard_sk HAVING count(*) > 1
"""

FACT_ORPHAN_KEYS = ("WITH " + SCORES_CTE.lstrip() + ATHLETE_CTE + COMPETITION_CTE + WORKOUT_CTE
                    + REGION_CTE + f"""
SELECT 'athlete' AS relationship, athlete_sk AS key_value, count(*) AS rows FROM fact
WHERE athlete_sk NOT IN (SELECT {_sk('athlete_key')} FROM sa) GROUP BY athlete_sk
UNION ALL
SELECT 'competition', competition_sk, count(*) FROM fact
WHERE competition_sk NOT IN (SELECT competition_sk FROM dc) GROUP BY competition_sk
UNION ALL
SELECT 'workout', workout_sk, count(*) FROM fact
WHERE workout_sk NOT IN (SELECT {_sk('workout_key')} FROM sw) GROUP BY workout_sk
UNION ALL
SELECT 'region', region_key, count(*) FROM fact
WHERE region_key IS NOT NULL
  AND region_key NOT IN (SELECT region_key FROM sr WHERE region_key IS NOT NULL)
GROUP BY region_key
""")

WINNERS_FROM_LANDING = ("WITH bronze_pages AS (" + SHAPED_LANDING + "\n),\n"
                        + DIVISION_WINNERS.strip()[len("WITH "):])

# Queries whose results also carry build stamps (crt_ts, upd_ts): every other
# column is stated here, and the tests compare those.
SILVER_ENTRIES = "WITH " + ENTRIES_CTE.lstrip() + """
SELECT competition_key, athlete_key, affiliate_key, region_key, country_key, division_key,
       competition_year, competition_division, competition_scaled, competition_region, source_page,
       competitor_id, competitor_name, first_name, last_name, gender, age, height, weight, status,
       team_captain, profile_pic_s3_key, affiliate_id, affiliate_name, region_id, region_name,
       country_code, country_name, entrant_division_id, overall_rank, overall_score, next_stage,
       is_country_champion, is_highlighted, scores_array, src_crt_ts, src_upd_ts, src_sys
FROM se
"""

_SCORE_SELECT = """competition_key, athlete_key, workout_key, athlete_workout_key, affiliate_key,
       region_key, country_key, division_key, competition_year, competition_division,
       competition_scaled, competition_region, competitor_id, competitor_name, first_name,
       last_name, gender, age, height, weight, affiliate_id, affiliate_name, region_id,
       region_name, country_code, country_name, entrant_division_id, overall_rank, overall_score,
       next_stage, workout_number, workout_rank, workout_score_raw, workout_score_display,
       time_seconds, score_identifier, judge_name, judge_user_id, heat, lane,
       workout_affiliate_name, is_valid, has_video, is_scaled_workout, workout_breakdown,
       mobile_score_display, source_page, src_crt_ts, src_upd_ts, src_sys"""

SILVER_SCORES = "WITH " + SCORES_CTE.lstrip() + "\nSELECT " + _SCORE_SELECT + "\nFROM ss\n"

FACT_WORKOUT_SCORES = ("WITH " + SCORES_CTE.lstrip() + "\nSELECT athlete_sk, competition_sk, "
                       "workout_sk, athlete_workout_sk, athlete_key, competition_key, "
                       + _SCORE_SELECT.replace("competition_key, athlete_key, ", "", 1)
                       + "\nFROM fact\n")

AGG_LEADERBOARD = "WITH " + SCORES_CTE.lstrip() + """
SELECT md5(athlete_sk || '-' || competition_sk) AS leaderboard_sk, athlete_sk, competition_sk,
       overall_rank, overall_score, min(src_crt_ts) AS src_crt_ts, max(src_upd_ts) AS src_upd_ts,
       max(src_sys) AS src_sys
FROM fact GROUP BY athlete_sk, competition_sk, overall_rank, overall_score
"""

DIM_ATHLETE = ("WITH " + TYPED_CTE.lstrip() + ATHLETE_CTE + f"""
SELECT {_sk('athlete_key')} AS athlete_sk, athlete_key, competitor_id, competitor_name, first_name,
       last_name, gender, age, height, weight, affiliate_id, affiliate_name, region_id, region_name,
       country_code, country_name, entrant_division_id, status AS athlete_status, team_captain,
       profile_pic_s3_key, src_crt_ts, src_upd_ts, src_sys
FROM sa
""")

DIM_COMPETITION = "WITH " + COMPETITION_CTE.lstrip(",\n") + "\nSELECT * FROM dc"

DIM_WORKOUT = ("WITH " + FLAT_CTE.lstrip() + WORKOUT_CTE + f"""
SELECT {_sk('workout_key')} AS workout_sk, workout_key, competition_key, {CTX}, workout_number,
       src_crt_ts, src_upd_ts, src_sys
FROM sw
""")

BRONZE_FIRST_LOAD = SHAPED_LANDING

BRONZE_UPSERT_LATEST_PER_KEY = "WITH " + MERGED_CTE.lstrip() + "\nSELECT * FROM merged"

WORKOUT_COMPLETION_RATES = "WITH " + SCORES_CTE.lstrip() + """,
field AS (SELECT competition_key AS ck, count(*) AS entries FROM se
          WHERE athlete_key IS NOT NULL GROUP BY competition_key),
sc AS (SELECT competition_key, workout_number, count(*) AS scored FROM ss
       WHERE athlete_key IS NOT NULL AND workout_number IS NOT NULL AND workout_rank IS NOT NULL
       GROUP BY competition_key, workout_number)
SELECT sc.competition_key, sc.workout_number, coalesce(field.entries, 0) AS entries, sc.scored,
       CASE WHEN coalesce(field.entries, 0) > 0 THEN sc.scored / field.entries END AS completion_rate
FROM sc LEFT JOIN field ON sc.competition_key IS NOT DISTINCT FROM field.ck
"""

SLICE_LOAD_FRESHNESS = """
WITH stored AS (SELECT year, division, scaled, region, count(DISTINCT page) AS stored_pages,
                       max(src_upd_ts) AS last_stored_ts
                FROM bronze_pages GROUP BY year, division, scaled, region),
landed AS (SELECT year, division, scaled, region, max(load_ts) AS last_landed_ts
           FROM landing_pages WHERE load_ts IS NOT NULL GROUP BY year, division, scaled, region),
newer AS (SELECT l.year, l.division, l.scaled, l.region, count(*) AS newer_landed_rows,
                 count(DISTINCT l.page) AS newer_landed_pages
          FROM landing_pages l LEFT JOIN stored s
            ON l.year IS NOT DISTINCT FROM s.year AND l.division IS NOT DISTINCT FROM s.division
           AND l.scaled IS NOT DISTINCT FROM s.scaled AND l.region IS NOT DISTINCT FROM s.region
          WHERE l.load_ts IS NOT NULL AND (s.last_stored_ts IS NULL OR l.load_ts > s.last_stored_ts)
          GROUP BY l.year, l.division, l.scaled, l.region),
keys AS (SELECT year, division, scaled, region FROM stored
         UNION SELECT year, division, scaled, region FROM landed)
SELECT k.year, k.division, k.scaled, k.region, coalesce(s.stored_pages, 0) AS stored_pages,
       s.last_stored_ts, l.last_landed_ts, coalesce(n.newer_landed_rows, 0) AS newer_landed_rows,
       coalesce(n.newer_landed_pages, 0) AS newer_landed_pages
FROM keys k
LEFT JOIN stored s ON k.year IS NOT DISTINCT FROM s.year AND k.division IS NOT DISTINCT FROM s.division
  AND k.scaled IS NOT DISTINCT FROM s.scaled AND k.region IS NOT DISTINCT FROM s.region
LEFT JOIN landed l ON k.year IS NOT DISTINCT FROM l.year AND k.division IS NOT DISTINCT FROM l.division
  AND k.scaled IS NOT DISTINCT FROM l.scaled AND k.region IS NOT DISTINCT FROM l.region
LEFT JOIN newer n ON k.year IS NOT DISTINCT FROM n.year AND k.division IS NOT DISTINCT FROM n.division
  AND k.scaled IS NOT DISTINCT FROM n.scaled AND k.region IS NOT DISTINCT FROM n.region
"""

ATHLETE_PROFILE_HISTORY = ("WITH landed AS (" + SHAPED_LANDING + """
), all_pages AS (
  SELECT raw_page_sk, run_id, year, division, scaled, region, page, payload, src_crt_ts, src_upd_ts, src_sys FROM bronze_pages
  UNION ALL SELECT * FROM landed),
t AS (WITH bronze_pages AS (SELECT * FROM all_pages), """ + TYPED_CTE.lstrip() + """ SELECT * FROM typed),
seen AS (
  SELECT athlete_key, src_upd_ts AS seen, competitor_name, affiliate_id, affiliate_name, region_id, country_code
  FROM t WHERE athlete_key IS NOT NULL AND src_upd_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY athlete_key, src_upd_ts ORDER BY year DESC NULLS LAST, competitor_name NULLS LAST,
    affiliate_id NULLS LAST, affiliate_name NULLS LAST, region_id NULLS LAST, country_code NULLS LAST) = 1),
starts AS (
  SELECT * FROM seen
  WINDOW w AS (PARTITION BY athlete_key ORDER BY seen)
  QUALIFY row_number() OVER w = 1
    OR lag((competitor_name, affiliate_id, affiliate_name, region_id, country_code)) OVER w
       IS DISTINCT FROM (competitor_name, affiliate_id, affiliate_name, region_id, country_code))
SELECT athlete_key, seen AS valid_from, lead(seen) OVER w AS valid_to, lead(seen) OVER w IS NULL AS is_current,
       competitor_name, affiliate_id, affiliate_name, region_id, country_code
FROM starts WINDOW w AS (PARTITION BY athlete_key ORDER BY seen)
""")

ATHLETE_RETENTION = "WITH " + ENTRIES_CTE.lstrip() + """,
takes_part AS (SELECT DISTINCT athlete_key, competition_year FROM se WHERE athlete_key IS NOT NULL AND competition_year IS NOT NULL),
firsts AS (SELECT athlete_key, min(competition_year) AS first_year FROM takes_part GROUP BY athlete_key),
cohorts AS (SELECT first_year, count(*) AS cohort_size FROM firsts GROUP BY first_year),
years AS (SELECT DISTINCT competition_year FROM takes_part)
SELECT c.first_year, y.competition_year, c.cohort_size, count(t.athlete_key) AS athletes,
       count(t.athlete_key) / c.cohort_size AS retention
FROM cohorts c JOIN years y ON y.competition_year >= c.first_year
LEFT JOIN (SELECT * FROM takes_part JOIN firsts USING (athlete_key)) t
  ON t.first_year = c.first_year AND t.competition_year = y.competition_year
GROUP BY c.first_year, y.competition_year, c.cohort_size
"""

ATHLETE_PERCENTILE_TREND = "WITH " + _HISTORY.lstrip() + """,
years AS (SELECT athlete_key, competition_year, count(*) AS entries, avg(percentile) AS percentile FROM hist
          WHERE competition_key IS NOT NULL AND percentile IS NOT NULL GROUP BY athlete_key, competition_year)
SELECT athlete_key, competition_year, entries, percentile, lag(competition_year) OVER w AS previous_year,
       lag(percentile) OVER w AS previous_percentile, percentile - lag(percentile) OVER w AS percentile_change
FROM years WINDOW w AS (PARTITION BY athlete_key ORDER BY competition_year)
"""

WORKOUT_SCORE_DISTRIBUTION = "WITH " + SCORES_CTE.lstrip() + r""",
texts AS (SELECT competition_key, workout_number, lower(trim(workout_score_display, ' ')) AS t FROM ss),
decoded AS (
  SELECT competition_key, workout_number,
    CASE WHEN regexp_full_match(t, '[0-9]{1,9}:[0-5][0-9](:[0-5][0-9])?') THEN 'seconds'
         WHEN regexp_full_match(t, '[0-9]{1,9} *reps?') THEN 'reps' END AS unit,
    CASE WHEN regexp_full_match(t, '[0-9]{1,9}:[0-5][0-9]:[0-5][0-9]')
         THEN split_part(t, ':', 1)::BIGINT * 3600 + split_part(t, ':', 2)::BIGINT * 60 + split_part(t, ':', 3)::BIGINT
         WHEN regexp_full_match(t, '[0-9]{1,9}:[0-5][0-9]') THEN split_part(t, ':', 1)::BIGINT * 60 + split_part(t, ':', 2)::BIGINT
         WHEN regexp_full_match(t, '[0-9]{1,9} *reps?') THEN regexp_extract(t, '[0-9]+')::BIGINT END AS value
  FROM texts),
placed AS (SELECT *, row_number() OVER (PARTITION BY competition_key, workout_number, unit ORDER BY value) AS place,
                  count(*) OVER (PARTITION BY competition_key, workout_number, unit) AS n FROM decoded)
SELECT competition_key, workout_number, unit, count(*) AS scores, min(value) AS min_value,
       max(value) FILTER (WHERE place = (n + 3) // 4) AS q1_value, max(value) FILTER (WHERE place = (n + 1) // 2) AS median_value,
       max(value) FILTER (WHERE place = (3 * n + 3) // 4) AS q3_value, max(value) AS max_value
FROM placed GROUP BY competition_key, workout_number, unit
"""

WORKOUT_INFLUENCE = "WITH " + SCORES_CTE.lstrip() + """
SELECT competition_key, workout_number, count(*) AS athletes,
       CASE WHEN min(workout_rank) < max(workout_rank) AND min(overall_rank) < max(overall_rank)
            THEN corr(workout_rank, overall_rank) END AS rank_correlation
FROM fact WHERE competition_key IS NOT NULL AND athlete_key IS NOT NULL AND workout_number IS NOT NULL
  AND workout_rank IS NOT NULL AND overall_rank IS NOT NULL
GROUP BY competition_key, workout_number
"""

BRONZE_REPAIR = f"""
SELECT {_PAGE_SK} AS raw_page_sk, run_id, year, division, scaled, region, page, payload, src_crt_ts, src_upd_ts, src_sys
FROM bronze_pages
QUALIFY row_number() OVER (PARTITION BY year, division, scaled, region, page
  ORDER BY src_upd_ts DESC NULLS LAST, src_crt_ts DESC NULLS LAST, run_id DESC NULLS LAST, payload DESC NULLS LAST,
           src_sys DESC NULLS LAST) = 1
"""

BRONZE_VALIDATED_LOAD = ("WITH accepted AS (SELECT * FROM landing_pages WHERE load_ts IS NOT NULL AND year IS NOT NULL "
                         "AND division IS NOT NULL AND scaled IS NOT NULL AND region IS NOT NULL AND page IS NOT NULL "
                         "AND json_valid(payload) AND CASE WHEN json_valid(payload) THEN "
                         "json_type(json_extract(CAST(payload AS JSON), '$.leaderboardRows')) END = 'ARRAY'),\n"
                         + MERGED_CTE.lstrip().replace("FROM landing_pages", "FROM accepted") + "\nSELECT * FROM merged")

ATHLETE_IDENTITY_RESOLUTION = "WITH " + FLAT_CTE.lstrip() + f""",
ids AS (SELECT *, nullif(trim({_e('entrant.competitorId')}, ' '), '') AS stated, trim({_e('entrant.competitorName')}, ' ') AS name,
               upper(trim({_e('entrant.gender')}, ' ')) AS gender, {_e('entrant.countryOfOriginCode')} AS country,
               {_e('entrant.regionId')} AS home FROM flat),
known AS (SELECT name, gender, country, home, count(DISTINCT stated) AS n, min(stated) AS id FROM ids
          WHERE name <> '' GROUP BY name, gender, country, home)
SELECT raw_page_sk, run_id, year, division, scaled, region, page, src_upd_ts, entry_position,
       coalesce(stated, CASE WHEN n = 1 THEN id END) AS athlete_id,
       CASE WHEN stated IS NOT NULL THEN 'stated' WHEN n = 1 THEN 'recovered' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS resolution,
       CASE WHEN stated IS NULL THEN coalesce(n, 0) END AS candidates
FROM ids LEFT JOIN known ON ids.name = known.name AND ids.gender IS NOT DISTINCT FROM known.gender
  AND ids.country IS NOT DISTINCT FROM known.country AND ids.home IS NOT DISTINCT FROM known.home
"""

# Keys with dots, quotes or brackets would be written differently; the pages have none.
PAYLOAD_SCHEMA_PROFILE = """
WITH pages AS (SELECT payload, src_upd_ts AS seen FROM bronze_pages UNION ALL SELECT payload, load_ts FROM landing_pages),
numbered AS (SELECT row_number() OVER () AS n, seen, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM pages),
fields AS (
  SELECT n, seen, regexp_replace(t.fullkey, '\\[[0-9]+\\]', '[]', 'g') AS path,
         CASE t.type WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS value_type
  FROM numbered, json_tree(doc) t WHERE doc IS NOT NULL
  UNION ALL SELECT n, seen, '$', 'malformed' FROM numbered WHERE doc IS NULL)
SELECT path, value_type, count(*) AS occurrences, count(DISTINCT n) AS pages, min(seen) AS first_seen, max(seen) AS last_seen
FROM fields GROUP BY path, value_type
"""

DASHBOARD_REFRESH = "WITH " + LABEL_CTE.lstrip(",\n") + f""",
c AS ({ATHLETE_CONSISTENCY}), s AS ({WORKOUT_RANK_SPREAD}), w AS ({DIVISION_WINNERS}), d AS ({DIVISION_COMPETITIVENESS}),
charts AS (
  SELECT 'athlete_consistency' AS dataset, NULL::BIGINT AS competition_year, NULL::BIGINT AS competition_division,
         NULL::BIGINT AS competition_scaled, NULL::BIGINT AS competition_region, CAST(top_finishes AS VARCHAR) AS item,
         CAST(athletes AS DOUBLE) AS value FROM c
  UNION ALL SELECT 'workout_rank_spread', {CTX}, CAST(workout_number AS VARCHAR), rank_spread FROM s
  UNION ALL SELECT 'division_winners', {CTX}, competitor_name, overall_score FROM w
  UNION ALL SELECT 'division_competitiveness', {CTX}, NULL, avg_rank FROM d)
SELECT dataset, {CTX}, label AS division_name, item, value
FROM charts LEFT JOIN lab ON code_type = 'division' AND code = competition_division
"""

REFETCH_PLAN = "WITH " + MERGED_CTE.lstrip() + """,
kept AS (WITH bronze_pages AS (SELECT * FROM merged) """ + BRONZE_REPAIR + """),
p AS (SELECT * FROM kept WHERE year IS NOT NULL AND division IS NOT NULL AND scaled IS NOT NULL AND region IS NOT NULL AND page IS NOT NULL),
last AS (SELECT year, division, scaled, region, max(page) AS last_page FROM p GROUP BY year, division, scaled, region),
numbers AS (SELECT year, division, scaled, region, unnest(generate_series(1, last_page)) AS page FROM last),
listed AS (WITH bronze_pages AS (SELECT * FROM p), """ + FLAT_CTE.lstrip() + """
  SELECT DISTINCT year, division, scaled, region, page, src_upd_ts, json_extract_string(entry, '$.entrant.competitorId') AS athlete
  FROM flat WHERE json_extract_string(entry, '$.entrant.competitorId') IS NOT NULL),
moved AS (SELECT l.year, l.division, l.scaled, l.region, l.page, l.src_upd_ts, count(DISTINCT l.athlete) AS moved_athletes
  FROM listed l JOIN listed o ON (l.year, l.division, l.scaled, l.region, l.athlete) = (o.year, o.division, o.scaled, o.region, o.athlete)
    AND o.src_upd_ts > l.src_upd_ts GROUP BY ALL)
SELECT year, division, scaled, region, page, 'missing' AS reason, NULL::TIMESTAMP AS stored_upd_ts, 0 AS moved_athletes
FROM numbers ANTI JOIN p USING (year, division, scaled, region, page)
UNION ALL SELECT year, division, scaled, region, page, 'unreadable', src_upd_ts, 0 FROM p WHERE NOT coalesce(json_valid(payload), false)
UNION ALL SELECT year, division, scaled, region, page, 'outdated', src_upd_ts, moved_athletes FROM moved
"""

# Stamped query name -> SQL of all its columns but crt_ts and upd_ts.
STAMPED_QUERY_SQL: dict[str, str] = {
    "silver_entries": SILVER_ENTRIES,
    "silver_scores": SILVER_SCORES,
    "fact_workout_scores": FACT_WORKOUT_SCORES,
    "agg_leaderboard": AGG_LEADERBOARD,
    "dim_athlete": DIM_ATHLETE,
    "dim_competition": DIM_COMPETITION,
    "dim_workout": DIM_WORKOUT,
    "bronze_first_load": BRONZE_FIRST_LOAD,
    "bronze_upsert_latest_per_key": BRONZE_UPSERT_LATEST_PER_KEY,
    "bronze_stream_ingest": BRONZE_UPSERT_LATEST_PER_KEY,
    "bronze_repair": BRONZE_REPAIR,
    "bronze_validated_load": BRONZE_VALIDATED_LOAD,
}

# Query name -> SQL.
QUERY_SQL: dict[str, str] = {
    "silver_competition": SILVER_COMPETITION,
    "silver_scaled_type": SILVER_SCALED_TYPE,
    "silver_division": SILVER_DIVISION,
    "silver_region": SILVER_REGION,
    "silver_workout": SILVER_WORKOUT,
    "silver_athlete": SILVER_ATHLETE,
    "silver_year": SILVER_YEAR,
    "flatten_entries": FLATTEN_ENTRIES,
    "athlete_consistency": ATHLETE_CONSISTENCY,
    "workout_rank_spread": WORKOUT_RANK_SPREAD,
    "division_winners": DIVISION_WINNERS,
    "division_competitiveness": DIVISION_COMPETITIVENESS,
    "label_codes": LABEL_CODES,
    "top_n_per_slice": TOP_N_PER_SLICE,
    "athlete_history": ATHLETE_HISTORY,
    "athlete_rank_change_yoy": ATHLETE_RANK_CHANGE_YOY,
    "country_participation": COUNTRY_PARTICIPATION,
    "affiliate_summary": AFFILIATE_SUMMARY,
    "judge_activity": JUDGE_ACTIVITY,
    "invalid_score_share": INVALID_SCORE_SHARE,
    "age_group_distribution": AGE_GROUP_DISTRIBUTION,
    "slice_field_size": SLICE_FIELD_SIZE,
    "multi_slice_athletes": MULTI_SLICE_ATHLETES,
    "division_switchers": DIVISION_SWITCHERS,
    "country_champions": COUNTRY_CHAMPIONS,
    "athlete_workout_ranks_wide": ATHLETE_WORKOUT_RANKS_WIDE,
    "workout_leaders": WORKOUT_LEADERS,
    "next_stage_entries": NEXT_STAGE_ENTRIES,
    "affiliate_changes": AFFILIATE_CHANGES,
    "late_page_report": LATE_PAGE_REPORT,
    "bronze_grain_check": BRONZE_GRAIN_CHECK,
    "payload_entry_counts": PAYLOAD_ENTRY_COUNTS,
    "moved_entries_report": MOVED_ENTRIES_REPORT,
    "score_parse_failures": SCORE_PARSE_FAILURES,
    "slice_page_gaps": SLICE_PAGE_GAPS,
    "stale_trailing_pages": STALE_TRAILING_PAGES,
    "landing_validation": LANDING_VALIDATION,
    "not_null_violations": NOT_NULL_VIOLATIONS,
    "leaderboard_conflicts": LEADERBOARD_CONFLICTS,
    "leaderboard_movement": LEADERBOARD_MOVEMENT,
    "stream_fact_refresh": STREAM_FACT_REFRESH,
    "stream_run_summary": STREAM_RUN_SUMMARY,
    "stream_slice_athletes": STREAM_SLICE_ATHLETES,
    "fact_star_view": FACT_STAR_VIEW,
    "unique_violations": UNIQUE_VIOLATIONS,
    "fact_orphan_keys": FACT_ORPHAN_KEYS,
    "winners_from_landing": WINNERS_FROM_LANDING,
    "workout_completion_rates": WORKOUT_COMPLETION_RATES,
    "slice_load_freshness": SLICE_LOAD_FRESHNESS,
    "athlete_profile_history": ATHLETE_PROFILE_HISTORY,
    "athlete_retention": ATHLETE_RETENTION,
    "athlete_percentile_trend": ATHLETE_PERCENTILE_TREND,
    "workout_score_distribution": WORKOUT_SCORE_DISTRIBUTION,
    "workout_influence": WORKOUT_INFLUENCE,
    "dashboard_refresh": DASHBOARD_REFRESH,
    "refetch_plan": REFETCH_PLAN,
    "athlete_identity_resolution": ATHLETE_IDENTITY_RESOLUTION,
    "payload_schema_profile": PAYLOAD_SCHEMA_PROFILE,
}
