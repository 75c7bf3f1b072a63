WITH RECURSIVE
reposts AS (
    SELECT user_id AS src, repost_of_user_id AS dst, 1 / count(*) OVER (PARTITION BY user_id) AS share
    FROM deliveries WHERE is_first AND repost_of_user_id <> user_id
),
users AS (
    SELECT user_id, count(*) FILTER (incoming) AS n_reposted, count(*) FILTER (NOT incoming) AS n_reposts,
        count(*) OVER () AS n_users
    FROM (SELECT unnest([src, dst]) AS user_id, unnest([false, true]) AS incoming FROM reposts)
    GROUP BY user_id
),
ranks (iteration, user_id, influence, n_reposted, n_reposts) AS (
    SELECT 0, user_id, 1 / n_users, n_reposted, n_reposts FROM users
    UNION ALL
    SELECT iteration + 1, user_id,
        0.15 / count(*) OVER ()
        + 0.85 * (coalesce(inflow, 0) + coalesce(sum(influence) FILTER (n_reposts = 0) OVER (), 0) / count(*) OVER ()),
        n_reposted, n_reposts
    FROM ranks
    LEFT JOIN (
        SELECT dst, sum(influence * share) AS inflow FROM ranks JOIN reposts ON src = user_id GROUP BY dst
    ) ON dst = user_id
    WHERE iteration < 20
)
SELECT * EXCLUDE (iteration) FROM ranks WHERE iteration = 20
