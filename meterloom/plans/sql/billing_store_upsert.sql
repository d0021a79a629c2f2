SELECT billing_cycle_id, subscription_id, event_name, workflow_name,
       coalesce(fresh.cost, kept.cost) AS cost, coalesce(fresh.ids, kept.ids) AS ids,
       CASE WHEN fresh.ids IS NULL THEN 'kept' WHEN kept.ids IS NULL THEN 'inserted'
            ELSE 'replaced' END AS outcome
FROM archive_records AS fresh
FULL JOIN billing_store AS kept USING (billing_cycle_id, subscription_id, event_name, workflow_name)
