SELECT country_code, town, count(*) AS n_posts, count(*) FILTER (score > 0) AS n_positive,
    count(*) FILTER (score < 0) AS n_negative, avg(score) AS mean_score,
    sum(sum(score)) OVER country / sum(count(*)) OVER country AS country_mean_score
FROM (SELECT place.country_code, place.town, score FROM scored_posts)
WHERE country_code IS NOT NULL
GROUP BY country_code, town
WINDOW country AS (PARTITION BY country_code)
