WITH
tokens AS (
    SELECT post_id, created_at, replace(lang, 'pt', 'br') AS lang, unnest(string_split(text, ' ')) AS token,
        generate_subscripts(string_split(text, ' '), 1) AS position
    FROM archive_posts
    WHERE is_first AND lang IN ('en', 'it', 'pt') AND contains(lower(text), 'covid')
),
scores AS (
    SELECT post_id, created_at, t.lang, sum(weight) AS score
    FROM tokens t JOIN listed l ON l.lang = t.lang AND word = lower(token) AND regexp_full_match(word, '[a-z]+')
    GROUP BY ALL
),
tags AS (
    SELECT post_id, token AS hashtag FROM tokens WHERE starts_with(token, '#') GROUP BY post_id, token
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY count(*) DESC, min(position)) = 1
)
SELECT lang, window_end, count(*) AS n_pairs, sum(score)::BIGINT AS score_sum
FROM (
    SELECT DISTINCT lang, time_bucket(INTERVAL 5 SECOND, created_at) + step AS window_end, score, hashtag
    FROM scores JOIN tags USING (post_id), minute_steps
    WHERE score <> 0
)
GROUP BY ALL
