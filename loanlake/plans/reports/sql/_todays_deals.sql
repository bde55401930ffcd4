-- Production's deals on its latest snapshot date.
SELECT * FROM deal_loans WHERE env = 'prod'
QUALIFY snapshot_date = max(snapshot_date) OVER ()
