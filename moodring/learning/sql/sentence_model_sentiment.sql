WITH
sentences AS (
    SELECT post_id, lang, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS sentence_no
    FROM (SELECT post_id, lang, regexp_split_to_array(text, '[.!?\n]') AS parts FROM scored_posts)
),
tokens AS (
    SELECT post_id, lang, sentence_no, lower(unnest(parts)) AS word, generate_subscripts(parts, 1) AS position
    FROM (SELECT *, regexp_extract_all(sentence, '[\pL\pM''-]+|[,;]') AS parts FROM sentences)
),
words AS (
    SELECT *, count(*) FILTER (word IN (',', ';') OR word_role = 'contrast') OVER earlier AS clause_no
    FROM tokens LEFT JOIN sentence_model USING (lang, word)
    WINDOW earlier AS (PARTITION BY post_id, sentence_no ORDER BY position ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
    QUALIFY word NOT IN (',', ';')
),
weighed AS (
    SELECT post_id, sentence_no, valence,
        if(lag(word_role) OVER earlier = 'booster', 2, 1) AS boost,
        if(count(*) FILTER (word_role = 'contrast') OVER earlier > 0, 2, 1) AS stress,
        count(*) FILTER (word_role = 'negator') OVER (
            PARTITION BY post_id, sentence_no, clause_no ORDER BY position ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
        ) % 2 = 1 AS is_negated
    FROM words
    WINDOW earlier AS (
        PARTITION BY post_id, sentence_no ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT post_id, lang, count(DISTINCT sentence_no)::INT AS n_sentences,
    (count(*) FILTER (is_negated AND valence <> 0))::INT AS n_negated,
    coalesce(sum(valence * boost * stress * if(is_negated, -1, 1)), 0)::BIGINT AS model_score,
    score AS list_score, sign(model_score) = sign(score) AS agree
FROM scored_posts LEFT JOIN weighed USING (post_id)
GROUP BY post_id, lang, score
