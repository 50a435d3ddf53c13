"""The community jobs in plain SQL."""

from trialtide.plans.inputs_sql import ACTIVITY, OFFER_COHORT

_SUBSCRIBERS = "(SELECT DISTINCT user_uid FROM trial_starts WHERE user_uid IS NOT NULL)"

IN_TRIAL_ACTIVITY = f"WITH {OFFER_COHORT}, {ACTIVITY} SELECT * FROM activity"

LIFETIME_ACTIVITY_COUNTS = f"""
    SELECT user_uid,
        nullif((SELECT count(*) FROM user_comments WHERE user_id = user_uid), 0) AS total_comments,
        (SELECT count(*) FROM discussions WHERE user_id = user_uid) AS post_count,
        nullif((SELECT count(*) FROM reviews WHERE uid = user_uid), 0) AS review_posts,
        nullif((SELECT count(*) FROM video_views WHERE uid = user_uid), 0) AS view_count
    FROM {_SUBSCRIBERS}"""

COMMENT_COUNT_DISTRIBUTION = f"""
    WITH authors AS (
        SELECT user_id, count(*) AS total_comments
        FROM user_comments WHERE user_id IS NOT NULL GROUP BY user_id
    )
    SELECT total_comments, count(*) AS people,
        count(*) FILTER (user_uid IS NULL) AS people_without_start,
        count(*) / sum(count(*)) OVER () AS people_share
    FROM {_SUBSCRIBERS} FULL JOIN authors ON user_id = user_uid GROUP BY total_comments"""

COMMENT_SENTIMENT = r"""
    WITH texts AS (
        SELECT DISTINCT id, user_id, regexp_extract_all(
            lower(regexp_replace(coalesce(comment_text, ''), '<[^<>]*>', '', 'g')), '[\pL\pN'']+'
        ) AS words
        FROM user_comments
    ),
    meanings AS (
        SELECT id, place, if(word_kind = 'sentiment', coalesce(valence, 0), 0) AS base,
            if(word_kind = 'booster', coalesce(valence, 0), 0) AS boost,
            word_kind = 'negator' AS negates
        FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
        LEFT JOIN lexicon USING (word)
    ),
    valued AS (
        SELECT id, (base + sign(base) * lag(boost, 1, 0) OVER (PARTITION BY id ORDER BY place))
            * if(bool_or(negates) OVER (
                PARTITION BY id ORDER BY place ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
            ), -0.74, 1) AS x
        FROM meanings
    ),
    sums AS (
        SELECT id, if(abs(sum(x)) <= 1e-9, 0, sum(x)) AS s, sum(if(x > 0, x + 1, 0)) AS p,
            sum(if(x < 0, 1 - x, 0)) AS n, count(*) FILTER (x = 0) AS z
        FROM valued GROUP BY id
    )
    SELECT id, user_id, coalesce(n / (p + n + z), 0) AS neg, coalesce(z / (p + n + z), 0) AS neu,
        coalesce(p / (p + n + z), 0) AS pos, coalesce(s / sqrt(s * s + 15), 0) AS compound
    FROM texts LEFT JOIN sums USING (id)"""

USER_SENTIMENT = f"""
    WITH {OFFER_COHORT},
    scores AS (
        SELECT id, unnest(['neg', 'neu', 'pos', 'compound']) AS score_type,
            unnest([neg, neu, pos, compound]) AS x
        FROM ({COMMENT_SENTIMENT})
    )
    SELECT user_uid, score_type, success, count(*) AS comment_count, avg(x) AS mean_score
    FROM user_comments JOIN scores USING (id) JOIN cohort ON user_id = user_uid GROUP BY ALL"""

FOLLOW_DEGREE_CENTRALITY = f"""
    WITH edges AS (SELECT * FROM user_follows WHERE follower_uid IS NOT NULL AND target_uid IS NOT NULL),
    graph AS (
        SELECT count(*) AS nodes
        FROM (SELECT follower_uid FROM edges UNION SELECT target_uid FROM edges)
    ),
    degrees AS (
        SELECT user_uid, (SELECT count(*) FROM edges WHERE follower_uid = user_uid) AS out_degree,
            (SELECT count(*) FROM edges WHERE target_uid = user_uid) AS in_degree,
            (SELECT nodes FROM graph) AS nodes
        FROM {_SUBSCRIBERS}
    )
    SELECT user_uid, out_degree, in_degree,
        if(nodes > 1, out_degree / (nodes - 1), sign(out_degree)) AS out_centrality,
        if(nodes > 1, in_degree / (nodes - 1), sign(in_degree)) AS in_centrality
    FROM degrees"""
