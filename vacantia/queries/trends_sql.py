"""DuckDB reference SQL for the monthly panel and skill trends."""

from vacantia.queries.cleaning_sql import CLEAN_POSTINGS
from vacantia.queries.enrichment_sql import EXTRACT_POSTING_SKILLS
from vacantia.queries.shared_sql import MENTIONS, month, rounded


def _skill_month_grid(mentions: str) -> str:
    return f"""
    WITH counts AS MATERIALIZED (SELECT skill, month, count(*) AS counted FROM ({mentions}) GROUP BY ALL),
    calendar AS (
        SELECT generate_series(min(month || '-01')::DATE, max(month || '-01')::DATE, INTERVAL 1 MONTH) FROM counts),
    cells AS (
        SELECT skill, strftime(unnest(months), '%Y-%m') AS month,
            (generate_subscripts(months, 1) - 1)::INT AS month_index, len(months) AS n
        FROM (SELECT DISTINCT skill, (FROM calendar) AS months FROM counts))
    SELECT skill, month, month_index, n, coalesce(counted, 0) AS mentions
    FROM cells LEFT JOIN counts USING (skill, month)"""


def compute_unrounded_trends(mentions: str) -> str:
    return f"""
    SELECT *, CASE WHEN round(growth, 11) >= 1.5 AND round(slope, 11) > 0 THEN 'Emerging'
                   WHEN round(growth, 11) <= 0.75 AND round(slope, 11) < 0 THEN 'Declining'
                   ELSE 'Stable' END AS trend_label
    FROM (
        SELECT skill, sum(mentions)::BIGINT AS total_mentions, max(month) AS last_observed_month,
            avg(mentions) FILTER (month_index < greatest(1, n // 3)) AS early,
            avg(mentions) FILTER (month_index >= n - greatest(3, n // 4)) AS recent,
            if(count(*) = 1, 0, regr_slope(mentions, month_index)) AS slope, (recent + 1) / (early + 1) AS growth
        FROM ({_skill_month_grid(mentions)}) GROUP BY skill HAVING total_mentions >= 5)"""


def _rounded_trends(mentions: str) -> str:
    return f"""
    SELECT skill, total_mentions, {rounded("early", 3)} AS early_avg_mentions,
        {rounded("recent", 3)} AS recent_avg_mentions, {rounded("slope", 4)} AS linear_slope,
        {rounded("growth", 4)} AS growth_score, trend_label, last_observed_month
    FROM ({compute_unrounded_trends(mentions)})"""


SKILL_MONTHLY_PANEL = f"""
SELECT *, coalesce(rolling_3m / nullif(lag(rolling_3m, 3) OVER in_time, 0) - 1, 0) AS pct_change_3m,
    lag(mentions, 1, 0) OVER in_time AS lag_1, lag(mentions, 2, 0) OVER in_time AS lag_2
FROM (
    SELECT skill, month, month_index, mentions,
        avg(mentions) OVER (PARTITION BY skill ORDER BY month ROWS 2 PRECEDING) AS rolling_3m,
        avg(mentions) OVER (PARTITION BY skill ORDER BY month ROWS 5 PRECEDING) AS rolling_6m
    FROM ({_skill_month_grid(MENTIONS)}))
WINDOW in_time AS (PARTITION BY skill ORDER BY month)
"""

SKILL_TRENDS = _rounded_trends(MENTIONS)

RAW_TEXT_TO_SKILL_TRENDS = _rounded_trends(
    f"""SELECT {month("posted_date")} AS month, unnest(string_split(extracted_skills, '|')) AS skill
    FROM ({CLEAN_POSTINGS}) JOIN ({EXTRACT_POSTING_SKILLS}) USING (row_no) WHERE skill_count > 0"""
)

_SUPPORTED = (
    f"SELECT * FROM ({compute_unrounded_trends(MENTIONS)}) WHERE total_mentions >= 30"
)

TREND_LABEL_COUNTS = (
    f"SELECT trend_label, count(*) AS skills FROM ({_SUPPORTED}) GROUP BY ALL"
)

TREND_LEADERS = f"""
SELECT trend_label,
    row_number() OVER (PARTITION BY trend_label
                       ORDER BY round(growth, 11) * if(trend_label = 'Emerging', -1, 1), skill)::INT AS rank_no,
    skill, total_mentions, {rounded("growth", 4)} AS growth_score,
    count(*) OVER (PARTITION BY trend_label) AS label_skills, count(*) OVER () AS supported_skills
FROM ({_SUPPORTED}) QUALIFY rank_no <= CASE trend_label WHEN 'Emerging' THEN 10 WHEN 'Declining' THEN 8 END
"""
