"""DuckDB reference queries for the rating jobs, written for clarity over views of the inputs."""

from tallyworks.ratings.tables import TEXT_FORMATS

_FEED_CTES = r"""
split AS (SELECT *, [nullif(x, '\N') FOR x IN string_split(line, '::')] AS f FROM rating_feed),
feed AS (
    SELECT *, [CASE WHEN regexp_full_match(x, '[+-]?[0-9]+') THEN TRY_CAST(x AS BIGINT) END
               FOR x IN f] AS n
    FROM split),
feed_users AS (
    SELECT line_id, folder, n[1] AS user_id, left(f[2], 1) AS sex, TRY_CAST(n[3] AS TINYINT) AS age,
           TRY_CAST(n[4] AS TINYINT) AS occupation, left(f[5], 5) AS zipcode
    FROM feed WHERE folder = 'users'),
feed_movies AS (
    SELECT line_id, folder, TRY_CAST(n[1] AS INT) AS movie_id, left(f[2], 1024) AS movie_name,
           f[3] AS movie_type
    FROM feed WHERE folder = 'movies'),
feed_ratings AS (
    SELECT line_id, folder, n[1] AS user_id, TRY_CAST(n[2] AS INT) AS movie_id,
           TRY_CAST(n[3] AS TINYINT) AS rate, TRY_CAST(n[4] AS INT) AS times
    FROM feed WHERE folder = 'ratings')
"""

_VALID_RATING_FILTER = (
    "user_id IS NOT NULL AND movie_id IS NOT NULL AND rate BETWEEN 1 AND 5"
)

_VOTES_CTE = f"""
votes AS MATERIALIZED (
    SELECT * FROM ratings WHERE {_VALID_RATING_FILTER}
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY times DESC NULLS LAST, rate DESC) = 1)
"""

_TITLES_CTE = """
titles AS (
    SELECT movie_id, min(movie_name) AS movie_name, true AS listed
    FROM movies WHERE movie_id IS NOT NULL GROUP BY movie_id)
"""

_TOP_RATINGS_CLAUSE = (
    "ORDER BY rate DESC NULLS LAST, movie_id NULLS LAST, user_id NULLS LAST LIMIT 10"
)


def _rating_by_age_sql(ratings: str, users: str) -> str:
    return f"""
    SELECT age, avg(rate) AS avg_rate FROM {ratings} JOIN {users} USING (user_id)
    WHERE movie_id = 2116 GROUP BY age ORDER BY age NULLS FIRST
    """


def _often_rated_by_men_sql(ratings: str, users: str) -> str:
    return f"""
    SELECT movie_id, avg(rate) AS avg_rate, count(*) AS rate_cnt
    FROM {ratings} JOIN {users} USING (user_id)
    WHERE sex = 'M' GROUP BY movie_id HAVING count(*) > 50
    """


def _top_rated_sql(ratings: str, users: str, movies: str) -> str:
    return f"""
    SELECT 'M' AS sex, movie_name, avg_rate, rate_cnt
    FROM ({_often_rated_by_men_sql(ratings, users)}) JOIN {movies} USING (movie_id)
    ORDER BY avg_rate DESC NULLS LAST, movie_id, movie_name NULLS LAST LIMIT 10
    """


def _most_active_woman_sql(ratings: str, users: str) -> str:
    return f"""
    SELECT user_id, count(*) AS rate_cnt FROM {ratings} JOIN {users} USING (user_id)
    WHERE sex = 'F' GROUP BY user_id ORDER BY rate_cnt DESC, user_id LIMIT 1
    """


def _top_pick_means_sql(candidates: str, ratings: str, movies: str) -> str:
    return f"""
    SELECT movie_name, avg(rate) AS avg_rate
    FROM (SELECT movie_id FROM {candidates} {_TOP_RATINGS_CLAUSE})
    JOIN {ratings} USING (movie_id) JOIN {movies} USING (movie_id)
    GROUP BY movie_name
    """


def _top_rater_favourites_sql(ratings: str, users: str, movies: str) -> str:
    candidates = f"{ratings} SEMI JOIN ({_most_active_woman_sql(ratings, users)}) USING (user_id)"
    return _top_pick_means_sql(candidates, ratings, movies)


def _random_walk_pass_sql(iteration: int) -> str:
    return f"""
    received_{iteration} AS (
        SELECT user_id, sum(score / n_likes) / count(*) AS part
        FROM likes JOIN scores_{iteration - 1} USING (movie_id) GROUP BY user_id),
    scores_{iteration} AS MATERIALIZED (
        SELECT movie_id, count(*) AS n_likes, 0.15 / count(*) OVER () + 0.85 * sum(part) AS score
        FROM likes JOIN received_{iteration} USING (user_id) GROUP BY movie_id)
    """


def _bias_pass_sql(iteration: int) -> str:
    return f"""
    movies_{iteration} AS MATERIALIZED (
        SELECT movie_id, sum(rate - mu - user_offset) / (count(*) + 5) AS movie_offset
        FROM centred JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id),
    users_{iteration} AS MATERIALIZED (
        SELECT user_id, sum(rate - mu - movie_offset) / (count(*) + 5) AS user_offset
        FROM centred JOIN movies_{iteration} USING (movie_id) GROUP BY user_id)
    """


FEED_USERS = f"WITH {_FEED_CTES} SELECT * EXCLUDE (line_id, folder) FROM feed_users"

FEED_MOVIES = f"WITH {_FEED_CTES} SELECT * EXCLUDE (line_id, folder) FROM feed_movies"

FEED_TABLES = f"""
WITH {_FEED_CTES}
SELECT * EXCLUDE (line_id)
FROM (FROM feed_users UNION ALL BY NAME FROM feed_movies UNION ALL BY NAME FROM feed_ratings)
"""

ALL_RATINGS = "SELECT * FROM ratings"

FEATURED_RATINGS = "SELECT * FROM ratings WHERE movie_id = 2116"

RATINGS_WITH_VIEWERS = """
SELECT * FROM ratings
JOIN (SELECT user_id, sex, age, count(*) AS copies FROM viewers GROUP BY ALL) USING (user_id)
"""

RATINGS_BY_MEN = """
SELECT * FROM ratings
JOIN (SELECT user_id, count(*) AS copies FROM viewers WHERE sex = 'M' GROUP BY ALL) USING (user_id)
"""

RATINGS_BY_WOMEN = """
SELECT * FROM ratings WHERE user_id IN (SELECT user_id FROM viewers WHERE sex = 'F')
"""

MEAN_PER_MOVIE = "SELECT movie_id, avg(rate) AS avg_rate FROM ratings GROUP BY movie_id"

COUNT_PER_USER = "SELECT user_id, count(*) AS rate_cnt FROM ratings GROUP BY user_id"

OFTEN_RATED_BY_MEN = _often_rated_by_men_sql("ratings", "viewers")

LABELLED_MEANS = f"SELECT 'M' AS sex, * FROM ({OFTEN_RATED_BY_MEN})"

MEANS_WITH_TITLES = """
SELECT movie_id, movie_name, avg_rate, rate_cnt FROM movies
JOIN (SELECT movie_id, avg(rate) AS avg_rate, count(*) AS rate_cnt FROM ratings GROUP BY ALL)
USING (movie_id)
"""

MOST_ACTIVE_WOMAN = _most_active_woman_sql("ratings", "viewers")

HIGHEST_RATINGS = f"SELECT user_id, movie_id, rate FROM ratings {_TOP_RATINGS_CLAUSE}"

MEANS_OF_HIGHEST_RATINGS = _top_pick_means_sql("ratings", "ratings", "movies")

RATING_BY_AGE = _rating_by_age_sql("ratings", "viewers")

TOP_RATED = _top_rated_sql("ratings", "viewers", "movies")

TOP_RATER_FAVOURITES = _top_rater_favourites_sql("ratings", "viewers", "movies")

SEGMENT_FAVOURITES = _top_pick_means_sql(f"({RATINGS_BY_WOMEN})", "ratings", "movies")

ANSWERS_FROM_FEED = f"""
WITH {_FEED_CTES}
SELECT 1 AS question, CAST(age AS VARCHAR) AS label, avg_rate, CAST(NULL AS BIGINT) AS rate_cnt
FROM ({_rating_by_age_sql("feed_ratings", "feed_users")})
UNION ALL
SELECT 2, movie_name, avg_rate, rate_cnt
FROM ({_top_rated_sql("feed_ratings", "feed_users", "feed_movies")})
UNION ALL
SELECT 3, movie_name, avg_rate, NULL
FROM ({_top_rater_favourites_sql("feed_ratings", "feed_users", "feed_movies")})
"""

MERGED_RATINGS = f"""
WITH {_FEED_CTES},
offered AS (
    SELECT *, false AS from_feed FROM ratings
    UNION ALL SELECT user_id, movie_id, rate, times, true FROM feed_ratings)
SELECT user_id, movie_id, rate, times,
       CASE WHEN bool_and(from_feed) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            WHEN from_feed THEN 'updated' ELSE 'kept' END AS action
FROM offered WHERE {_VALID_RATING_FILTER}
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY times DESC NULLS LAST, from_feed DESC, rate DESC) = 1
"""

MERGED_VIEWERS = f"""
WITH {_FEED_CTES},
stored AS (
    SELECT user_id, struct_pack(sex, age, occupation, zipcode) AS stored_row
    FROM viewers WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY age DESC NULLS LAST, sex DESC NULLS LAST, occupation DESC NULLS LAST,
                 zipcode DESC NULLS LAST) = 1),
delivered AS (
    SELECT user_id, struct_pack(sex, age, occupation, zipcode) AS feed_row
    FROM feed_users WHERE user_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id))
SELECT user_id, unnest(coalesce(feed_row, stored_row)),
       CASE WHEN stored_row IS NULL THEN 'inserted'
            WHEN feed_row IS NOT NULL AND feed_row IS DISTINCT FROM stored_row THEN 'updated'
            ELSE 'kept' END AS action
FROM stored FULL JOIN delivered USING (user_id)
"""

INTEGRITY_AUDIT = """
SELECT 'null_id' AS check_name, count(*) FILTER (user_id IS NULL OR movie_id IS NULL) AS n_bad,
       count(*) AS n_checked
FROM ratings
UNION ALL SELECT 'null_rate', count(*) - count(rate), count(*) FROM ratings
UNION ALL SELECT 'rate_out_of_range', count(*) FILTER (rate < 1 OR rate > 5), count(*) FROM ratings
UNION ALL
SELECT 'unknown_user', (SELECT count(user_id) FROM ratings ANTI JOIN viewers USING (user_id)),
       count(*)
FROM ratings
UNION ALL
SELECT 'unknown_movie', (SELECT count(movie_id) FROM ratings ANTI JOIN movies USING (movie_id)),
       count(*)
FROM ratings
UNION ALL
SELECT 'repeated_rating', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)),
       count(*)
FROM ratings
UNION ALL
SELECT 'repeated_pair',
       (SELECT count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
       count(*)
FROM ratings
UNION ALL SELECT 'repeated_user_id', count(user_id) - count(DISTINCT user_id), count(*) FROM viewers
UNION ALL
SELECT 'repeated_movie_id', count(movie_id) - count(DISTINCT movie_id), count(*) FROM movies
UNION ALL
SELECT 'shared_name',
       (SELECT count(*) FROM movies a
        SEMI JOIN movies b ON a.movie_name = b.movie_name AND a.movie_id <> b.movie_id),
       count(*)
FROM movies
"""

MOVIE_SUMMARY = f"""
WITH {_TITLES_CTE},
rated AS (
    SELECT movie_id, count(*) AS rate_cnt, count(DISTINCT user_id) AS n_raters,
           avg(rate) AS avg_rate, median(CAST(rate AS DOUBLE)) AS median_rate,
           stddev_pop(rate) AS stddev_rate
    FROM ratings WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, coalesce(listed, false) AS listed, movie_name, coalesce(rate_cnt, 0) AS rate_cnt,
       coalesce(n_raters, 0) AS n_raters, avg_rate, median_rate, stddev_rate
FROM titles FULL JOIN rated USING (movie_id)
"""

DEMOGRAPHIC_CUBE = """
SELECT CAST(grouping(movie_id, sex, age) AS INT) AS level, movie_id, sex, age,
       count(*) AS rate_cnt, avg(rate) AS avg_rate
FROM ratings JOIN viewers USING (user_id)
GROUP BY CUBE (movie_id, sex, age) HAVING count(*) > 0
"""

MOVIE_GENRES = """
SELECT DISTINCT movie_id,
       translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           AS genre
FROM (SELECT movie_id, unnest(string_split(movie_type, '|')) AS piece FROM movies)
WHERE genre <> ''
"""

TOP_PER_GENRE = f"""
WITH {_TITLES_CTE},
rated AS (
    SELECT movie_id, avg(rate) AS avg_rate, count(*) AS rate_cnt
    FROM ratings GROUP BY movie_id HAVING count(*) > 50 AND count(rate) > 0)
SELECT genre,
       CAST(row_number() OVER (PARTITION BY genre ORDER BY avg_rate DESC, movie_id) AS INT)
           AS place,
       movie_id, movie_name, avg_rate, rate_cnt
FROM ({MOVIE_GENRES}) JOIN rated USING (movie_id) JOIN titles USING (movie_id)
QUALIFY place <= 10
"""

RATING_GAP = f"""
WITH {_TITLES_CTE},
compared AS (
    SELECT movie_id, count(rate) FILTER (sex = 'M') AS cnt_m, avg(rate) FILTER (sex = 'M') AS avg_m,
           count(rate) FILTER (sex = 'F') AS cnt_f, avg(rate) FILTER (sex = 'F') AS avg_f
    FROM ratings JOIN viewers USING (user_id) WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT movie_id, movie_name, cnt_m, avg_m, cnt_f, avg_f, avg_f - avg_m AS gap
FROM compared LEFT JOIN titles USING (movie_id) WHERE cnt_m > 50 AND cnt_f > 50
"""

RATING_HISTORY = """
WITH months AS (
    SELECT movie_id,
           CAST(date_trunc('month', epoch_ms(CAST(times AS BIGINT) * 1000)) AS DATE) AS month,
           count(*) AS rate_cnt, sum(rate) AS rate_sum, avg(rate) AS avg_rate
    FROM ratings WHERE movie_id IS NOT NULL AND rate IS NOT NULL AND times IS NOT NULL
    GROUP BY ALL)
SELECT m.movie_id, m.month, m.rate_cnt, m.avg_rate, CAST(sum(e.rate_cnt) AS BIGINT) AS total_cnt,
       sum(e.rate_sum) / sum(e.rate_cnt) AS total_avg,
       max(e.avg_rate) FILTER (e.month + INTERVAL 1 MONTH = m.month) AS previous_avg
FROM months m JOIN months e ON e.movie_id = m.movie_id AND e.month <= m.month
GROUP BY ALL
"""

LATEST_VOTES = f"WITH {_VOTES_CTE} SELECT * FROM votes"

VIEWER_FAVOURITES = f"""
WITH {_VOTES_CTE}, {_TITLES_CTE}
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY rate DESC, movie_id) AS INT) AS place,
       movie_id, movie_name, rate AS own_rate, avg(rate) OVER (PARTITION BY movie_id) AS avg_rate,
       count(*) OVER (PARTITION BY movie_id) AS n_raters
FROM votes LEFT JOIN titles USING (movie_id)
QUALIFY place <= 10
"""

SIMILAR_MOVIES = f"""
WITH {_VOTES_CTE},
measured AS (SELECT *, sum(rate * rate) OVER (PARTITION BY movie_id) AS squares FROM votes),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_id, count(*) AS n_common,
           sum(a.rate * b.rate) / sqrt(max(a.squares * b.squares)) AS similarity
    FROM measured a JOIN measured b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING count(*) >= 5)
SELECT movie_id,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, other_id)
            AS INT) AS place,
       other_id, n_common, similarity
FROM pairs QUALIFY place <= 10
"""

WALK_RANK = f"""
WITH {_VOTES_CTE},
likes AS MATERIALIZED (SELECT * FROM votes WHERE rate >= 4),
scores_0 AS (
    SELECT movie_id, count(*) AS n_likes, 1 / count(*) OVER () AS score
    FROM likes GROUP BY movie_id),
{",".join(_random_walk_pass_sql(iteration) for iteration in range(1, 11))}
SELECT * FROM scores_10
"""

ADJUSTED_MEANS = f"""
WITH {_VOTES_CTE},
centred AS MATERIALIZED (SELECT *, avg(rate) OVER () AS mu FROM votes),
users_0 AS (SELECT DISTINCT user_id, 0 AS user_offset FROM votes),
{",".join(_bias_pass_sql(iteration) for iteration in range(1, 11))}
SELECT movie_id, count(*) AS rate_cnt, avg(rate) AS avg_rate,
       max(mu + movie_offset) AS adjusted_rate
FROM centred JOIN movies_10 USING (movie_id) GROUP BY movie_id
"""

K_CORE = f"""
WITH RECURSIVE {_VOTES_CTE},
peeled AS (
    SELECT user_id, movie_id, rate, false AS settled FROM votes
    UNION ALL
    SELECT user_id, movie_id, rate, bool_and(stays) OVER ()
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
                    AND count(*) OVER (PARTITION BY movie_id) >= 5 AS stays
          FROM peeled WHERE NOT settled)
    QUALIFY stays)
SELECT kind, member_id, count(*) AS rate_cnt, avg(rate) AS avg_rate
FROM (SELECT unnest(['user', 'movie']) AS kind, unnest([user_id, movie_id]) AS member_id, rate
      FROM peeled WHERE settled)
GROUP BY ALL
"""

TOP_RATED_BY_SEX = f"""
WITH {_VOTES_CTE}, {_TITLES_CTE},
rated AS (
    SELECT sex, movie_id, avg(rate) AS avg_rate, count(*) AS rate_cnt
    FROM votes
    JOIN (SELECT DISTINCT user_id, sex FROM viewers WHERE sex IN ('M', 'F')) USING (user_id)
    GROUP BY ALL HAVING count(*) > 50)
SELECT sex,
       CAST(row_number() OVER (PARTITION BY sex ORDER BY avg_rate DESC, movie_id) AS INT) AS place,
       movie_id, movie_name, avg_rate, rate_cnt
FROM rated JOIN titles USING (movie_id) QUALIFY place <= 10
"""

TRENDING_MOVIES = """
WITH windowed AS (
    SELECT *, CAST(floor(times / 604800) AS BIGINT) - unnest(range(4)) AS week
    FROM ratings WHERE movie_id IS NOT NULL AND times IS NOT NULL),
counted AS (
    SELECT week, movie_id, count(*) AS rate_cnt, avg(rate) AS avg_rate FROM windowed GROUP BY ALL)
SELECT epoch_ms(week * 604800000) AS window_start,
       CAST(row_number() OVER (PARTITION BY week ORDER BY rate_cnt DESC, movie_id) AS INT) AS place,
       movie_id, rate_cnt, avg_rate
FROM counted QUALIFY place <= 10
"""

COHORT_RETENTION = """
WITH active AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', epoch_ms(times * 1000::BIGINT)) AS DATE) AS m
    FROM ratings WHERE user_id IS NOT NULL AND times IS NOT NULL),
users AS (
    SELECT min(m) AS cohort, max(m) AS latest, list(m) AS months FROM active GROUP BY user_id),
followed AS (
    SELECT *, unnest(range(1 + date_diff('month', cohort, (SELECT max(m) FROM active)))) AS since
    FROM users)
SELECT cohort, CAST(since AS INT) AS months_since, count(*) AS n_users,
       count(*) FILTER (list_contains(months, CAST(cohort + to_months(since) AS DATE))) AS n_active,
       count(*) FILTER (latest >= cohort + to_months(since)) AS n_remaining,
       n_active / n_users AS retention
FROM followed GROUP BY cohort, since
"""


def _data_dictionary_sql(kind: str) -> str:
    return " UNION ALL ".join(f"""
        SELECT 't_{kind.removesuffix("s")}' AS table_name, {position} AS position,
               '{field.name}' AS column_name, '{field.data_type}' AS data_type,
               '{field.comment}' AS comment, count(*) AS n_rows,
               count(*) - count({field.name}) AS n_nulls, count(DISTINCT {field.name}) AS n_distinct
        FROM feed_{kind}
        """ for position, field in enumerate(TEXT_FORMATS[kind].fields, start=1))


DATA_DICTIONARY = (
    f"WITH {_FEED_CTES} {' UNION ALL '.join(map(_data_dictionary_sql, TEXT_FORMATS))}"
)
