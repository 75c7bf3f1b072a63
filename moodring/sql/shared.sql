WITH
-- Every row of posts with a number of its own. lang is the code of its word lists, if it has any.
deliveries AS MATERIALIZED (
    SELECT
        * EXCLUDE (lang),
        row_number() OVER () AS row_id,
        lang AS feed_lang,
        CASE lang WHEN 'en' THEN 'en' WHEN 'it' THEN 'it' WHEN 'pt' THEN 'br' END AS lang,
        row_number() OVER (PARTITION BY post_id ORDER BY received_at) = 1 AS is_first,
        coalesce(contains(lower(text), 'covid'), false) AS is_tracked,
        received_at > created_at + INTERVAL 120 SECOND AS is_late,
        substring(split_part(text, chr(10), 1), 1, 144) || '...' AS preview
    FROM posts
),
token_uses AS (
    SELECT
        * EXCLUDE (text, preview),
        unnest(string_split(text, ' ')) AS token,
        generate_subscripts(string_split(text, ' '), 1) AS position
    FROM deliveries
),
listed AS (
    SELECT
        lang, word,
        bool_or(kind = 'stop') AS is_stop, bool_or(kind = 'pos') AS is_pos, bool_or(kind = 'neg') AS is_neg,
        CASE WHEN is_stop THEN 0 WHEN is_pos THEN 1 ELSE -1 END AS weight
    FROM word_lists
    WHERE kind IN ('stop', 'pos', 'neg')
    GROUP BY lang, word
),
-- Every use of a plain word; weight is null if the word is on no list.
word_uses AS (
    SELECT t.*, lower(t.token) AS word, l.weight, coalesce(l.is_stop, false) AS is_stop
    FROM token_uses t
    LEFT JOIN listed l ON l.lang = t.lang AND l.word = lower(t.token)
    WHERE regexp_full_match(lower(t.token), '[a-z]+')
),
tag_uses AS (
    SELECT *, token AS hashtag FROM token_uses WHERE starts_with(token, '#')
),
main_tags AS (
    SELECT row_id, hashtag, count(*) AS n_uses
    FROM tag_uses
    GROUP BY row_id, hashtag
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, min(position)) = 1
),
-- The different hashtags of each post as first delivered, and the pairs of them.
post_tags AS (
    SELECT DISTINCT post_id, hashtag FROM tag_uses WHERE is_first
),
tag_pairs AS (
    SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b
    FROM (SELECT *, count(*) OVER (PARTITION BY hashtag) AS n FROM post_tags) a
    JOIN (SELECT *, count(*) OVER (PARTITION BY hashtag) AS n FROM post_tags) b
        ON a.post_id = b.post_id AND a.hashtag < b.hashtag
    GROUP BY ALL
),
-- Deliveries in a scored language, with score, word counts and main hashtag.
scored AS (
    SELECT
        d.*, m.hashtag,
        coalesce(w.n_words, 0)::INT AS n_words,
        coalesce(w.n_positive, 0)::INT AS n_positive_words,
        coalesce(w.n_negative, 0)::INT AS n_negative_words,
        coalesce(w.score, 0)::INT AS score,
        CASE WHEN w.score > 0 THEN 'positive' WHEN w.score < 0 THEN 'negative' ELSE 'neutral' END AS label
    FROM deliveries d
    LEFT JOIN main_tags m USING (row_id)
    LEFT JOIN (
        SELECT
            row_id, count(*) AS n_words, sum(weight) AS score,
            count(*) FILTER (weight = 1) AS n_positive, count(*) FILTER (weight = -1) AS n_negative
        FROM word_uses WHERE NOT is_stop GROUP BY row_id
    ) w USING (row_id)
    WHERE d.lang IS NOT NULL
),
scored_posts AS (
    SELECT * FROM scored WHERE is_first
),
scored_tags AS (
    SELECT * FROM scored WHERE score <> 0 AND hashtag IS NOT NULL
),
-- From the start of a five-second tick to the ends of the twelve windows that cover it.
minute_steps AS (
    SELECT to_seconds(5 * k) AS step FROM generate_series(1, 12) AS steps (k)
),
by_arrival AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, received_at) + step AS window_end FROM scored_tags, minute_steps
),
by_writing AS (
    SELECT *, time_bucket(INTERVAL 5 SECOND, created_at) + step AS window_end FROM scored_tags, minute_steps
),
golds AS (
    SELECT post_id, label AS gold
    FROM post_labels
    GROUP BY post_id, label
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY post_id) AND label IN ('positive', 'neutral', 'negative')
),
-- Every scored delivery's class under naive Bayes with add-one smoothing.
classified AS (
    WITH
    examples AS (SELECT row_id, lang, gold FROM scored_posts JOIN golds USING (post_id)),
    counts AS (
        SELECT e.lang, gold, word, count(*) AS n FROM examples e JOIN word_uses USING (row_id)
        WHERE NOT is_stop GROUP BY ALL
    ),
    priors AS (
        SELECT lang, gold, ln(count(*) / sum(count(*)) OVER (PARTITION BY lang)) AS term
        FROM examples GROUP BY lang, gold
    ),
    likelihoods AS (
        SELECT
            lang, gold, word,
            ln((coalesce(n, 0) + 1) / sum(coalesce(n, 0) + 1) OVER (PARTITION BY lang, gold)) AS term
        FROM priors JOIN (SELECT DISTINCT lang, word FROM counts) USING (lang) LEFT JOIN counts USING (lang, gold, word)
    ),
    evidence AS (
        SELECT row_id, gold, sum(term) - max(sum(term)) OVER (PARTITION BY row_id) AS behind
        FROM (
            SELECT row_id, gold, term FROM deliveries JOIN priors USING (lang)
            UNION ALL
            SELECT row_id, gold, term FROM word_uses JOIN likelihoods USING (lang, word)
        )
        GROUP BY row_id, gold
    )
    SELECT row_id, min(gold) FILTER (behind > -1e-10) AS predicted, 1 / sum(exp(behind)) AS confidence
    FROM evidence GROUP BY row_id
),
-- Console lines with the report mark; printed is null unless the whole line is a report line.
marked_lines AS (
    SELECT
        run_id, line_no, line,
        regexp_extract(
            line, '^####([a-z]{2}); (\d\d-\d\d-\d\d (?:0[1-9]|1[0-2]):\d\d:[0-5]\d); (\d{1,18});(-?\d{1,18})$',
            ['lang', 'time', 'pairs', 'score']
        ) AS part,
        try_strptime('20' || part['time'], '%Y-%m-%d %H:%M:%S') AS printed
    FROM console_lines
    WHERE contains(line, '####')
),
report_lines AS (
    SELECT
        run_id, line_no, line, printed, part.lang AS lang, part.time AS printed_time,
        try_cast(part.pairs AS BIGINT) AS n_pairs, try_cast(part.score AS BIGINT) AS score_sum
    FROM marked_lines WHERE printed IS NOT NULL
),
-- Archive lines with their typed fields. Of a repeated key DuckDB reads the first value, not the last.
archive_fields AS (
    SELECT
        line_id, file_name, payload,
        CASE WHEN json_valid(payload) THEN payload END AS document,
        [
            try_cast(CASE WHEN json_type(document, path) LIKE '%BIGINT' THEN document ->> path END AS BIGINT)
            FOR path IN ['$.id', '$.createdAt', '$.user.id', '$.retweetedStatus.id']
        ] AS numbers,
        [
            CASE WHEN json_type(document, path) = 'VARCHAR' THEN document ->> path END
            FOR path IN ['$.lang', '$.text', '$.place.countryCode']
        ] AS strings,
        CASE
            WHEN coalesce(trim(payload, ' '), '') = '' THEN 'blank'
            WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN numbers[1] IS NULL THEN 'bad_id'
            WHEN numbers[2] BETWEEN 0 AND 4000000000000 THEN 'ok'
            ELSE 'bad_time'
        END AS status
    FROM archive_lines
),
archive_posts AS (
    SELECT
        line_id, file_name, payload, numbers[1] AS post_id, epoch_ms(numbers[2]) AS created_at,
        numbers[3] AS user_id, strings[1] AS lang, strings[2] AS text, numbers[4] AS repost_of_id,
        strings[3] AS country_code,
        line_id = min(line_id) OVER (PARTITION BY numbers[1]) AS is_first,
        count(*) OVER (PARTITION BY numbers[1]) AS n_copies
    FROM archive_fields WHERE status = 'ok'
)
