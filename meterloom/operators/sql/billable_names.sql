-- The names that are charged, with the step that each starts or ends.
SELECT unnest([step || 'Started', step || 'Ended']) AS event_name, step
FROM (SELECT unnest(['Stratigraphy', 'WellTrajectoryUpdate', 'ReservoirPropertyDistribution',
                     'FinalizeMud', 'ProductionHistory', 'Structure']) AS step)
UNION ALL
SELECT 'WorkflowUpgrade', NULL
