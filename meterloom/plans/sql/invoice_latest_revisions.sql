SELECT window_start, subscription_id, event_name, workflow_name, cost, ids, batch_id,
       count(*) OVER line AS revision_count
FROM (SELECT DISTINCT * FROM invoice_revisions)
WINDOW line AS (PARTITION BY window_start, subscription_id, event_name, workflow_name)
QUALIFY row_number() OVER (line ORDER BY batch_id DESC NULLS LAST, cost DESC, ids DESC) = 1
