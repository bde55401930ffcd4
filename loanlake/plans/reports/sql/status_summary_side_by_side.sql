WITH lines AS (
    SELECT
        summary, mba, count(*) AS loans, sum(balance) AS upb,
        sum(balance) / nullif(sum(sum(balance)) OVER (PARTITION BY summary), 0) AS share,
        row_number() OVER (
            PARTITION BY summary
            ORDER BY list_position(['Current', '1-29', '30-59', '60-89', '90-119', '120+', 'REO'], mba)
                NULLS LAST, mba
        )::INTEGER AS line_no
    FROM {{_latest_tracker_rows}}
    JOIN (VALUES ('all'), ('Bridge'), ('DSCR')) AS summaries(summary) ON summary IN ('all', product)
    WHERE mba IS NOT NULL
    GROUP BY summary, mba
)
SELECT
    a.line_no,
    a.mba AS all_mba, a.loans AS all_count, a.upb AS all_upb, a.share AS all_share,
    b.mba AS bridge_mba, b.loans AS bridge_count, b.upb AS bridge_upb, b.share AS bridge_share,
    d.mba AS dscr_mba, d.loans AS dscr_count, d.upb AS dscr_upb, d.share AS dscr_share
FROM lines a
LEFT JOIN lines b ON b.line_no = a.line_no AND b.summary = 'Bridge'
LEFT JOIN lines d ON d.line_no = a.line_no AND d.summary = 'DSCR'
WHERE a.summary = 'all'
