SELECT window_start, subscription_id, event_name, workflow_name,
       CAST(row_number() OVER history AS INTEGER) AS revision_no, batch_id, cost,
       cost - coalesce(lag(cost) OVER history, 0) AS amount
FROM (SELECT DISTINCT * FROM invoice_revisions)
WINDOW history AS (PARTITION BY window_start, subscription_id, event_name, workflow_name
                   ORDER BY batch_id NULLS FIRST, cost, ids)
QUALIFY amount <> 0
